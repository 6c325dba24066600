-- Capped clicks per stripped province, one-hour windows sliding by five seconds.
WITH capped AS (
  SELECT trim(province, ' ') AS province, epoch_s FROM ad_clicks
  QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY seq) <= 100
), counts AS (
  SELECT (epoch_s // 5 + i) * 5 AS window_end, province, count(*) AS cnt
  FROM capped CROSS JOIN range(1, 721) r(i) GROUP BY ALL)
SELECT window_end, province, cnt FROM counts
