-- Top three provinces by capped clicks per window, ties by province.
WITH capped AS (
  SELECT trim(province, ' ') AS province, epoch_s FROM ad_clicks
  QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY seq) <= 100
), counts AS (
  SELECT (epoch_s // 5 + i) * 5 AS window_end, province, count(*) AS cnt
  FROM capped CROSS JOIN range(1, 721) r(i) GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, province) AS INTEGER) AS rank,
       province, cnt
FROM counts QUALIFY rank <= 3
