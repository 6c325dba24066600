WITH r AS (
  SELECT DISTINCT seq, user_id, epoch_s, trim(behavior, ' ') AS b
  FROM user_behavior WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), g AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER w < 1800 THEN 0 ELSE 1 END AS starts
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS n FROM g
)
SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS actions,
       count(*) FILTER (b = 'pv') AS views, count(*) FILTER (b = 'buy') AS buys
FROM s GROUP BY user_id, n
