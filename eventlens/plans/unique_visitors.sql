-- Exact distinct users with a page view per tumbling UTC hour.
SELECT (epoch_s // 3600 + 1) * 3600 AS window_end, count(DISTINCT user_id) AS uv
FROM user_behavior
WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
