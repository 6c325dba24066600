-- Truncated mean page-view time per item and sliding window.
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL
)
SELECT (epoch_s // 300 + i) * 300 AS window_end, item_id,
       CAST(sum(epoch_s) // count(*) AS DOUBLE) AS mean_s
FROM views CROSS JOIN range(1, 13) r(i)
GROUP BY ALL
