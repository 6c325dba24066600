-- Top three categories by page views per sliding window.
WITH views AS (
  SELECT DISTINCT seq, category_id, epoch_s FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL AND category_id IS NOT NULL
), counts AS (
  SELECT (epoch_s // 300 + i) * 300 AS window_end, category_id, count(*) AS cnt
  FROM views CROSS JOIN range(1, 13) r(i)
  GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS INTEGER) AS rank,
       category_id, cnt
FROM counts
QUALIFY rank <= 3
