-- Per client address and UTC day with at least one failure: failed and total attempts,
-- distinct failing accounts, first and last failure time.
WITH r AS (
  SELECT ip, epoch_s, user_id, coalesce(trim(event_type, ' ') = 'fail', false) AS f
  FROM login_events WHERE epoch_s IS NOT NULL)
SELECT ip, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE f) AS fails, count(*) AS attempts,
       count(DISTINCT CASE WHEN f THEN user_id END) AS accounts,
       min(CASE WHEN f THEN epoch_s END) AS first_fail_s,
       max(CASE WHEN f THEN epoch_s END) AS last_fail_s
FROM r GROUP BY ALL HAVING count(*) FILTER (WHERE f) > 0
