-- Per account and UTC day: arrival-order alerts, first and last alert time.
WITH r AS (
  SELECT seq, user_id, epoch_s, coalesce(trim(event_type, ' ') = 'fail', false) AS f,
         lag(epoch_s) OVER w AS p_s,
         lag(coalesce(trim(event_type, ' ') = 'fail', false)) OVER w AS p_f
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq)),
a AS (SELECT user_id, epoch_s AS last_fail_s FROM r WHERE f AND p_f AND epoch_s < p_s + 2)
SELECT user_id, CAST(make_timestamp(last_fail_s * 1000000) AS DATE) AS day, count(*) AS alerts,
       min(last_fail_s) AS first_alert_s, max(last_fail_s) AS last_alert_s
FROM a GROUP BY ALL
