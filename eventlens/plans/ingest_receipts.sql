-- Typed receipts; a null pay channel stays null.
SELECT seq, trim(tx_id, ' ') AS tx_id, trim(pay_channel, ' ') AS pay_channel, make_timestamp(epoch_s * 1000000) AS ts
FROM receipts
WHERE tx_id IS NOT NULL AND trim(tx_id, ' ') <> '' AND epoch_s IS NOT NULL
