-- Steps between neighbouring views of different items, counted by users; the top three per item.
WITH views AS (
  SELECT DISTINCT seq, user_id, item_id, epoch_s FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), steps AS (
  SELECT user_id, item_id, epoch_s, lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w AS next_s
  FROM views WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
), pairs AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM steps
  WHERE next_item_id <> item_id AND next_s - epoch_s < 1800 GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id) AS INTEGER) AS rank,
       next_item_id, users
FROM pairs QUALIFY rank <= 3
