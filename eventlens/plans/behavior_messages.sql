-- One comma-separated message per record; null fields are empty text.
SELECT DISTINCT seq,
  coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(item_id AS VARCHAR), '') || ',' ||
  coalesce(CAST(category_id AS VARCHAR), '') || ',' || coalesce(behavior, '') || ',' ||
  coalesce(CAST(epoch_s AS VARCHAR), '') AS value
FROM user_behavior
