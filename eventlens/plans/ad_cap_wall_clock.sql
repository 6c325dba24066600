-- Within one wall-clock day: the first 100 clicks per (user, ad) in seq order.
SELECT seq, user_id, ad_id, province, city, epoch_s FROM ad_clicks
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) <= 100
