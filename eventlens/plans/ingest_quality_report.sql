-- Per feed: stored rows, distinct records, valid rows by each ingest rule, rejected.
WITH ub AS (
  SELECT count(*) AS rows, count(DISTINCT seq) AS records,
    count(DISTINCT CASE WHEN user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
          AND behavior IS NOT NULL AND trim(behavior, ' ') <> '' AND epoch_s IS NOT NULL THEN seq END) AS valid
  FROM user_behavior),
al AS (
  SELECT count(*) AS rows, count(DISTINCT seq) AS records,
    count(CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '\d{2}/\d{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               AND try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL THEN 1 END) AS valid
  FROM (SELECT seq, string_split(line, ' ') AS tok FROM access_log)),
ac AS (
  SELECT count(*) AS rows, count(DISTINCT seq) AS records,
    count(CASE WHEN user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL
               AND trim(province, ' ') <> '' AND epoch_s IS NOT NULL THEN 1 END) AS valid FROM ad_clicks),
me AS (
  SELECT count(*) AS rows, count(DISTINCT seq) AS records,
    count(CASE WHEN user_id IS NOT NULL AND behavior IS NOT NULL AND epoch_ms IS NOT NULL THEN 1 END) AS valid
  FROM marketing_events),
le AS (
  SELECT count(*) AS rows, count(DISTINCT seq) AS records,
    count(CASE WHEN user_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL THEN 1 END) AS valid
  FROM login_events),
oe AS (
  SELECT count(*) AS rows, count(DISTINCT seq) AS records,
    count(CASE WHEN order_id IS NOT NULL AND event_type IS NOT NULL AND tx_id IS NOT NULL AND epoch_s IS NOT NULL THEN 1 END) AS valid
  FROM order_events),
rc AS (
  SELECT count(*) AS rows, count(DISTINCT seq) AS records,
    count(CASE WHEN tx_id IS NOT NULL AND trim(tx_id, ' ') <> '' AND epoch_s IS NOT NULL THEN 1 END) AS valid
  FROM receipts),
u AS (
  SELECT 'user_behavior' AS feed, * FROM ub UNION ALL SELECT 'access_log', * FROM al
  UNION ALL SELECT 'ad_clicks', * FROM ac UNION ALL SELECT 'marketing_events', * FROM me
  UNION ALL SELECT 'login_events', * FROM le UNION ALL SELECT 'order_events', * FROM oe
  UNION ALL SELECT 'receipts', * FROM rc)
SELECT feed, rows, records, valid, records - valid AS rejected FROM u
