-- Per feed, rows by seq: lateness = max(0, latest earlier time - own time), in ms.
WITH t AS (
  SELECT 'user_behavior' AS feed, seq, t FROM (SELECT DISTINCT seq, epoch_s * 1000 AS t FROM user_behavior WHERE epoch_s IS NOT NULL)
  UNION ALL
  SELECT 'access_log', seq, epoch(ts)::BIGINT * 1000 FROM (
    SELECT seq, CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '\d{2}/\d{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS ts
    FROM (SELECT seq, string_split(line, ' ') AS tok FROM access_log)) WHERE ts IS NOT NULL
  UNION ALL SELECT 'ad_clicks', seq, epoch_s * 1000 FROM ad_clicks WHERE epoch_s IS NOT NULL
  UNION ALL SELECT 'marketing_events', seq, epoch_ms FROM marketing_events WHERE epoch_ms IS NOT NULL
  UNION ALL SELECT 'login_events', seq, epoch_s * 1000 FROM login_events WHERE epoch_s IS NOT NULL
  UNION ALL SELECT 'order_events', seq, epoch_s * 1000 FROM order_events WHERE epoch_s IS NOT NULL
  UNION ALL SELECT 'receipts', seq, epoch_s * 1000 FROM receipts WHERE epoch_s IS NOT NULL),
l AS (
  SELECT feed, greatest(coalesce(max(t) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS late
  FROM t)
SELECT feed, count(*) AS rows, count(CASE WHEN late > 0 THEN 1 END) AS disordered,
  count(CASE WHEN late > (CASE feed WHEN 'access_log' THEN 1000 WHEN 'login_events' THEN 5000 ELSE 0 END) THEN 1 END) AS beyond_bound,
  (CASE feed WHEN 'access_log' THEN 1000 WHEN 'login_events' THEN 5000 ELSE 0 END)::BIGINT AS bound_ms,
  max(late)::BIGINT AS max_lateness_ms
FROM l GROUP BY feed
