-- Typed marketing events, values as stored, millisecond timestamps.
SELECT seq, user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts
FROM marketing_events
WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND epoch_ms IS NOT NULL
