-- First create and the first pay after it in (time, seq) order; under 900 s is a success.
WITH e AS (
  SELECT order_id, seq, epoch_s, trim(event_type, ' ') AS et FROM order_events
  WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL),
c AS (SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) AS c_t, arg_min(seq, (epoch_s, seq)) AS c_seq
      FROM e WHERE et = 'create' GROUP BY order_id),
n AS (SELECT c.order_id, c.c_t, min((e.epoch_s, e.seq)) AS nxt
      FROM c LEFT JOIN e ON e.order_id = c.order_id AND e.et = 'pay'
           AND (e.epoch_s > c.c_t OR (e.epoch_s = c.c_t AND e.seq > c.c_seq))
      GROUP BY c.order_id, c.c_t)
SELECT order_id,
  CASE WHEN nxt IS NOT NULL AND nxt[1] - c_t < 900 THEN 'pay Success' ELSE 'timeout' END AS msg,
  CASE WHEN nxt IS NOT NULL AND nxt[1] - c_t < 900 THEN 'payed' ELSE 'timeout' END AS tag
FROM n
