-- Typed behavior records: one per seq, all fields present, behavior stripped.
SELECT DISTINCT seq, user_id, item_id, category_id, trim(behavior, ' ') AS behavior,
       make_timestamp(epoch_s * 1000000) AS ts
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND behavior IS NOT NULL AND trim(behavior, ' ') <> '' AND epoch_s IS NOT NULL
