-- Views per item in one-hour windows sliding by five minutes (12 windows per view).
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL
)
SELECT (epoch_s // 300 + i) * 300 AS window_end, item_id, count(*) AS cnt
FROM views CROSS JOIN range(1, 13) r(i)
GROUP BY ALL
