-- Typed access events: single-space split, at least 7 tokens, strict UTC time in token 4.
WITH t AS (SELECT seq, string_split(line, ' ') AS tok FROM access_log),
p AS (
  SELECT seq, tok,
    CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '\d{2}/\d{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM t)
SELECT seq, tok[1] AS ip, tok[2] AS user_id, ts, tok[6] AS method, tok[7] AS url
FROM p WHERE ts IS NOT NULL
