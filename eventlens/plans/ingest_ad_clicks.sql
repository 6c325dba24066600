-- Typed ad clicks; province and city stripped.
SELECT seq, user_id, ad_id, trim(province, ' ') AS province, trim(city, ' ') AS city,
       make_timestamp(epoch_s * 1000000) AS ts
FROM ad_clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL
  AND trim(province, ' ') <> '' AND epoch_s IS NOT NULL
