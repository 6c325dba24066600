-- Alerts of five jobs in one form; the names in braces stand for the statements of those jobs.
SELECT 'login_fail_bursts' AS kind, user_id::VARCHAR AS subject, first_fail_s + 2 AS alert_s, msg FROM {login_fail_bursts}
UNION
SELECT 'ad_blacklist_warnings', user_id || ':' || ad_id, epoch_s, msg FROM {ad_blacklist_warnings}
UNION
SELECT 'order_deadline_check', order_id::VARCHAR, create_s + 900, msg
FROM {order_deadline_check} JOIN (
  SELECT order_id, min(epoch_s) AS create_s FROM order_events WHERE trim(event_type, ' ') = 'create' GROUP BY order_id
) USING (order_id)
WHERE msg = 'order timeout'
UNION
SELECT CASE status WHEN 'unmatchedPays' THEN 'unmatched_pays' ELSE 'unmatched_receipts' END,
       tx_id, coalesce(pay_s, receipt_s) + 5, status
FROM {tx_reconcile} WHERE status <> 'matched'
