-- Actions other than uninstalls per UTC day, channel and behavior.
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, channel, behavior, count(*) AS cnt
FROM marketing_events
WHERE behavior IS NOT NULL AND channel IS NOT NULL AND behavior <> 'UNINSTALL'
GROUP BY ALL
