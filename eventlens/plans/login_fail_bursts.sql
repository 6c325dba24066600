-- Scan each user's rows by (time, seq) with a recursive state machine:
-- state (t0, last, n) of the open burst; emit when a burst closes with n >= 2.
WITH RECURSIVE r AS (
  SELECT user_id, epoch_s, coalesce(trim(event_type, ' ') = 'fail', false) AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS i
  FROM login_events
), s(user_id, i, t0, last, n, e0, elast, en) AS (
  SELECT user_id, i,
         CASE WHEN f THEN epoch_s END, CASE WHEN f THEN epoch_s END, CASE WHEN f THEN 1 ELSE 0 END,
         NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM r WHERE i = 1
  UNION ALL
  SELECT r.user_id, r.i,
    CASE WHEN s.t0 IS NOT NULL AND r.epoch_s <= s.t0 + 2 THEN (CASE WHEN r.f THEN s.t0 END)
         ELSE (CASE WHEN r.f THEN r.epoch_s END) END,
    CASE WHEN s.t0 IS NOT NULL AND r.epoch_s <= s.t0 + 2 THEN (CASE WHEN r.f THEN r.epoch_s END)
         ELSE (CASE WHEN r.f THEN r.epoch_s END) END,
    CASE WHEN s.t0 IS NOT NULL AND r.epoch_s <= s.t0 + 2 THEN (CASE WHEN r.f THEN s.n + 1 ELSE 0 END)
         ELSE (CASE WHEN r.f THEN 1 ELSE 0 END) END,
    CASE WHEN s.t0 IS NOT NULL AND r.epoch_s > s.t0 + 2 THEN s.t0 END,
    CASE WHEN s.t0 IS NOT NULL AND r.epoch_s > s.t0 + 2 THEN s.last END,
    CASE WHEN s.t0 IS NOT NULL AND r.epoch_s > s.t0 + 2 THEN s.n END
  FROM s JOIN r ON r.user_id = s.user_id AND r.i = s.i + 1
), closed AS (
  SELECT user_id, e0 AS t0, elast AS last, en AS n FROM s WHERE e0 IS NOT NULL
  UNION ALL
  SELECT user_id, t0, last, n FROM s
  WHERE t0 IS NOT NULL AND i = (SELECT max(i) FROM r WHERE r.user_id = s.user_id)
)
SELECT user_id, t0 AS first_fail_s, last AS last_fail_s, n::BIGINT AS fails,
       'login fail in 2 seconds for ' || n || '.times' AS msg
FROM closed WHERE n >= 2
