-- Distinct one-hash offsets (h = (h * 61 + code) mod 2^29 over the id's digits) per hour.
WITH views AS (
  SELECT (epoch_s // 3600 + 1) * 3600 AS window_end, CAST(user_id AS VARCHAR) AS uid
  FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL AND user_id IS NOT NULL
), offsets AS (
  SELECT window_end,
         list_reduce(list_prepend(0::BIGINT, list_transform(string_split(uid, ''), lambda c: ascii(c)::BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912) AS off
  FROM views
)
SELECT window_end, count(DISTINCT off) AS uv FROM offsets GROUP BY ALL
