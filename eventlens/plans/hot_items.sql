-- Top three items per sliding window, ties by smaller item id.
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL
), counts AS (
  SELECT (epoch_s // 300 + i) * 300 AS window_end, item_id, count(*) AS cnt
  FROM views CROSS JOIN range(1, 13) r(i)
  GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INTEGER) AS rank,
       item_id, cnt
FROM counts
QUALIFY rank <= 3
