-- Records per stripped behavior in one-hour windows sliding by five seconds (720 per record).
WITH records AS (
  SELECT DISTINCT seq, trim(behavior, ' ') AS behavior, epoch_s FROM user_behavior
  WHERE epoch_s IS NOT NULL AND behavior IS NOT NULL
)
SELECT (epoch_s // 5 + i) * 5 AS window_end, behavior, count(*) AS cnt
FROM records CROSS JOIN range(1, 721) r(i)
GROUP BY ALL
