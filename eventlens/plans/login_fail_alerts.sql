-- Adjacent rows per user in seq order, both failures, later one less than 2 s after.
WITH r AS (
  SELECT seq, user_id, epoch_s, coalesce(trim(event_type, ' ') = 'fail', false) AS f,
         lag(epoch_s) OVER w AS p_s,
         lag(coalesce(trim(event_type, ' ') = 'fail', false)) OVER w AS p_f
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, p_s AS first_fail_s, epoch_s AS last_fail_s, seq AS last_seq, 'login fail in 2 seconds' AS msg
FROM r WHERE f AND p_f AND epoch_s < p_s + 2
