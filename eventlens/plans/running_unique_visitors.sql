-- After every page view, distinct bitmap offsets of its hour among views with seq up to it.
WITH views AS (
  SELECT DISTINCT seq, (epoch_s // 3600 + 1) * 3600 AS window_end,
         list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT)),
                     lambda h, c: (h * 61 + c) % 536870912) AS off
  FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL AND user_id IS NOT NULL
), firsts AS (
  SELECT window_end, off, min(seq) AS fseq FROM views GROUP BY ALL
), marks AS (
  SELECT window_end, fseq, count(*) AS n FROM firsts GROUP BY ALL
)
SELECT v.window_end, v.seq,
       CAST((SELECT sum(n) FROM marks m WHERE m.window_end = v.window_end AND m.fseq <= v.seq) AS BIGINT) AS uv
FROM views v
