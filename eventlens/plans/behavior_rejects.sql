-- Behavior records failing validation, with the first failed check.
SELECT seq, reason FROM (
  SELECT DISTINCT seq,
    CASE WHEN user_id IS NULL THEN 'null user_id'
         WHEN category_id IS NULL THEN 'null category_id'
         WHEN behavior IS NULL OR trim(behavior, ' ') = '' THEN 'no behavior'
         WHEN epoch_s IS NULL THEN 'null time'
         WHEN item_id IS NULL THEN 'null item_id' END AS reason
  FROM user_behavior)
WHERE reason IS NOT NULL
