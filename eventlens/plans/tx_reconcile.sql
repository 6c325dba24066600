-- Matched pairs plus unmatched payments and receipts (5 s rule).
WITH p AS (SELECT seq AS pay_seq, order_id, tx_id, epoch_s AS pay_s FROM order_events WHERE tx_id <> ''),
r AS (SELECT seq AS receipt_seq, tx_id, pay_channel, epoch_s AS receipt_s FROM receipts),
m AS (SELECT p.tx_id, order_id, pay_s, pay_seq, pay_channel, receipt_s, receipt_seq
      FROM p JOIN r ON p.tx_id = r.tx_id AND r.receipt_s BETWEEN p.pay_s - 5 AND p.pay_s + 5),
rec AS (
  SELECT *, 'matched' AS status FROM m
  UNION ALL
  SELECT tx_id, order_id, pay_s, pay_seq, NULL, NULL, NULL, 'unmatchedPays' FROM p
  WHERE pay_seq NOT IN (SELECT pay_seq FROM m)
  UNION ALL
  SELECT tx_id, NULL, NULL, NULL, pay_channel, receipt_s, receipt_seq, 'unmatchedReceipts' FROM r
  WHERE receipt_seq NOT IN (SELECT receipt_seq FROM m))
SELECT tx_id, order_id, pay_s, pay_seq, pay_channel, receipt_s, receipt_seq, status FROM rec
