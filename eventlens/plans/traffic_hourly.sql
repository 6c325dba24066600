-- Hourly page views, exact visitors, bitmap visitors and the undercount.
WITH pv AS (
  SELECT (epoch_s // 3600 + 1) * 3600 AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
  FROM (SELECT DISTINCT seq, user_id, epoch_s FROM user_behavior
        WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL)
  GROUP BY ALL
), bm AS (
  SELECT window_end, count(DISTINCT off) AS uv_bitmap FROM (
    SELECT (epoch_s // 3600 + 1) * 3600 AS window_end,
           list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT)),
                       lambda h, c: (h * 61 + c) % 536870912) AS off
    FROM user_behavior
    WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL AND user_id IS NOT NULL)
  GROUP BY ALL
)
SELECT pv.window_end, pv.pv, pv.uv, coalesce(bm.uv_bitmap, 0) AS uv_bitmap,
       pv.uv - coalesce(bm.uv_bitmap, 0) AS undercount
FROM pv LEFT JOIN bm USING (window_end)
