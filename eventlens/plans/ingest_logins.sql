-- Typed login attempts; event type stripped.
SELECT seq, user_id, ip, trim(event_type, ' ') AS event_type, make_timestamp(epoch_s * 1000000) AS ts
FROM login_events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
