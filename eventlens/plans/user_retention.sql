WITH a AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day
  FROM user_behavior WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), f AS (
  SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM a
), n AS (
  SELECT first_day, count(DISTINCT user_id) AS total FROM f GROUP BY 1
)
SELECT first_day, day, count(*) AS users, count(*) / any_value(total) AS share
FROM f JOIN n USING (first_day) GROUP BY first_day, day
