-- Reconciliation on tx_id alone: full outer join.
WITH p AS (SELECT seq AS pay_seq, order_id, tx_id, epoch_s AS pay_s FROM order_events WHERE tx_id <> ''),
r AS (SELECT seq AS receipt_seq, tx_id, pay_channel, epoch_s AS receipt_s FROM receipts)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, pay_s, pay_seq, pay_channel, receipt_s, receipt_seq,
  CASE WHEN pay_seq IS NULL THEN 'unmatchedReceipts' WHEN receipt_seq IS NULL THEN 'unmatchedPays' ELSE 'matched' END AS status
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
