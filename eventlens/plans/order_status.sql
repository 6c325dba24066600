-- Four-way outcome per order from its earliest create and earliest pay.
WITH e AS (
  SELECT order_id, seq, epoch_s, trim(event_type, ' ') AS et FROM order_events
  WHERE trim(event_type, ' ') IN ('create', 'pay') AND order_id IS NOT NULL AND epoch_s IS NOT NULL),
c AS (SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) AS c_t, arg_min(seq, (epoch_s, seq)) AS c_seq, min(seq) AS c_first
      FROM e WHERE et = 'create' GROUP BY order_id),
p AS (SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) AS p_t, arg_min(seq, (epoch_s, seq)) AS p_seq, min(seq) AS p_first
      FROM e WHERE et = 'pay' GROUP BY order_id),
s AS (SELECT coalesce(c.order_id, p.order_id) AS order_id, c_t, c_seq, c_first, p_t, p_seq, p_first
      FROM c FULL OUTER JOIN p ON c.order_id = p.order_id),
st AS (SELECT order_id, coalesce(c_t, p_t) AS t,
  CASE WHEN c_t IS NOT NULL AND p_t IS NOT NULL AND (p_seq < c_seq OR p_t - c_t < 900) THEN 'payed successfully'
       WHEN c_t IS NOT NULL AND p_t IS NOT NULL THEN 'payed but already timeout'
       WHEN c_t IS NOT NULL THEN 'order timeout'
       ELSE 'already payed but not found create' END AS msg FROM s)
SELECT order_id, msg, CASE WHEN msg = 'payed successfully' THEN 'payed' ELSE 'timeout' END AS tag FROM st
