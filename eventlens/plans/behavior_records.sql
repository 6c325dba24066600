-- Exactly one row per record, as stored.
SELECT DISTINCT * FROM user_behavior
