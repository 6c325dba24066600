-- Distinct one-hash offsets per UTC hour, day and week from Monday.
WITH views AS (
  SELECT DISTINCT epoch_s, CAST(user_id AS VARCHAR) AS uid
  FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL AND user_id IS NOT NULL
), offsets AS (
  SELECT epoch_s,
         list_reduce(list_prepend(0::BIGINT, list_transform(string_split(uid, ''), lambda c: ascii(c)::BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912) AS off
  FROM views
), periods AS (
  SELECT 'hour' AS grain, epoch_s // 3600 * 3600 AS start_s, off FROM offsets
  UNION ALL SELECT 'day', epoch_s // 86400 * 86400, off FROM offsets
  UNION ALL SELECT 'week', (epoch_s - 345600) // 604800 * 604800 + 345600, off FROM offsets
)
SELECT grain, start_s, count(DISTINCT off) AS uv FROM periods GROUP BY ALL
