-- The first 100 clicks per (user, ad, UTC day of the click) in seq order.
SELECT seq, user_id, ad_id, province, city, epoch_s FROM ad_clicks
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY seq) <= 100
