-- Typed order events; empty transaction ids stay empty strings.
SELECT seq, order_id, trim(event_type, ' ') AS event_type, trim(tx_id, ' ') AS tx_id,
       make_timestamp(epoch_s * 1000000) AS ts
FROM order_events
WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND tx_id IS NOT NULL AND epoch_s IS NOT NULL
