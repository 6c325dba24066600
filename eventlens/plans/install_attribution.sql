-- Every install beside the latest earlier click of its user.
WITH clicks AS (SELECT * FROM marketing_events WHERE behavior = 'CLICK'),
credits AS (
  SELECT i.seq, max((c.epoch_ms, c.seq)) AS click
  FROM marketing_events i JOIN clicks c ON c.user_id = i.user_id AND (c.epoch_ms, c.seq) < (i.epoch_ms, i.seq)
  WHERE i.behavior = 'INSTALL' GROUP BY i.seq
)
SELECT i.seq, i.user_id, i.epoch_ms AS install_ms, c.seq AS click_seq, c.epoch_ms AS click_ms, c.channel
FROM marketing_events i LEFT JOIN credits ON credits.seq = i.seq LEFT JOIN clicks c ON c.seq = credits.click[2]
WHERE i.behavior = 'INSTALL'
