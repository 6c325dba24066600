-- Page views per tumbling UTC hour.
SELECT (epoch_s // 3600 + 1) * 3600 AS window_end, count(*) AS pv
FROM (SELECT DISTINCT seq, epoch_s FROM user_behavior
      WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL)
GROUP BY ALL
