-- Actions other than uninstalls per (channel, behavior), 1 h windows sliding by 10 s.
WITH kept AS (
  SELECT channel, behavior, epoch_ms FROM marketing_events
  WHERE behavior IS NOT NULL AND channel IS NOT NULL AND behavior <> 'UNINSTALL')
SELECT window_end - 3600000 AS window_start, window_end, channel, behavior, cnt FROM (
  SELECT (epoch_ms // 10000 + i) * 10000 AS window_end, channel, behavior, count(*) AS cnt
  FROM kept CROSS JOIN range(1, 361) r(i) GROUP BY ALL)
