WITH r AS (
  SELECT category_id, user_id, epoch_s, trim(behavior, ' ') AS b FROM user_behavior
  WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND epoch_s IS NOT NULL
), v AS (
  SELECT category_id, user_id, min(epoch_s) AS t FROM r WHERE b = 'pv' GROUP BY ALL
)
SELECT v.category_id, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.user_id) FILTER (r.b = 'cart' AND r.epoch_s >= v.t) AS carters,
       count(DISTINCT v.user_id) FILTER (r.b = 'buy' AND r.epoch_s >= v.t) AS buyers,
       count(DISTINCT v.user_id) FILTER (r.b = 'buy' AND r.epoch_s >= v.t) / count(DISTINCT v.user_id) AS buy_rate
FROM v JOIN r USING (category_id, user_id) GROUP BY v.category_id
