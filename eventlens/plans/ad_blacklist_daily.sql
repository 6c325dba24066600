-- Per UTC day: (user, ad) pairs over the cap, offending users, dropped clicks.
WITH g AS (
  SELECT user_id, ad_id, epoch_s // 86400 AS day, count(*) AS clicks
  FROM ad_clicks GROUP BY ALL HAVING count(*) > 100)
SELECT CAST(make_timestamp(day * 86400 * 1000000) AS DATE) AS day, count(*) AS warned_pairs,
       count(DISTINCT user_id) AS warned_users, sum(clicks - 100)::BIGINT AS dropped_clicks
FROM g GROUP BY day
