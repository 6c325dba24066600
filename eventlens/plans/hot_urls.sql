-- Top five URLs per sliding window, ties by URL in byte order.
WITH t AS (SELECT seq, string_split(line, ' ') AS tok FROM access_log),
hits AS (
  SELECT seq, tok[7] AS url,
    epoch(CASE WHEN len(tok) >= 7 AND regexp_full_match(tok[4], '\d{2}/\d{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') END)::BIGINT AS epoch_s
  FROM t),
counts AS (
  SELECT (epoch_s // 5 + i) * 5 AS window_end, url, count(*) AS cnt
  FROM hits CROSS JOIN range(1, 121) r(i)
  WHERE epoch_s IS NOT NULL
  GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS INTEGER) AS rank, url, cnt
FROM counts QUALIFY rank <= 5
