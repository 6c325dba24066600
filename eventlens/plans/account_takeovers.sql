-- Successes after failure alerts, from an address that no earlier success of the account used.
WITH alerts AS (
  WITH r AS (
    SELECT seq, user_id, epoch_s, coalesce(trim(event_type, ' ') = 'fail', false) AS f,
           lag(epoch_s) OVER w AS p_s,
           lag(coalesce(trim(event_type, ' ') = 'fail', false)) OVER w AS p_f
    FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
  SELECT user_id, p_s AS first_fail_s, epoch_s AS last_fail_s, seq AS last_seq, 'login fail' AS msg
  FROM r WHERE f AND p_f AND epoch_s - p_s >= 0 AND epoch_s - p_s < 2
), successes AS (
  SELECT *, lag(epoch_s) OVER w AS p_s, lag(seq) OVER w AS p_seq
  FROM login_events WHERE trim(event_type, ' ') = 'success'
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT s.user_id, s.seq, s.epoch_s, s.ip, count(*) AS alerts
FROM successes s JOIN alerts a ON a.user_id = s.user_id AND (a.last_fail_s, a.last_seq) < (s.epoch_s, s.seq)
  AND (s.p_seq IS NULL OR (a.last_fail_s, a.last_seq) > (s.p_s, s.p_seq))
WHERE s.ip IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM successes e WHERE e.user_id = s.user_id AND e.ip = s.ip AND (e.epoch_s, e.seq) < (s.epoch_s, s.seq))
GROUP BY ALL
