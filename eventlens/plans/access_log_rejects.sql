-- Log lines that cannot be parsed, with the reason.
WITH t AS (SELECT seq, line, string_split(line, ' ') AS tok FROM access_log),
p AS (
  SELECT seq, line, tok,
    CASE WHEN line IS NULL OR len(tok) < 7 THEN 'too few fields'
         WHEN NOT regexp_full_match(tok[4], '\d{2}/\d{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              OR try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') IS NULL THEN 'bad time' END AS reason
  FROM t)
SELECT seq, line, reason FROM p WHERE reason IS NOT NULL
