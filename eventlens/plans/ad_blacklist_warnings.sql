-- The 101st click of every (user, ad, UTC day) group.
SELECT user_id, ad_id, epoch_s // 86400 AS day, seq, epoch_s, 'Click over maxCount100times today' AS msg
FROM ad_clicks
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY seq) = 101
