-- Paid by the deadline or not, for orders whose first create precedes every pay in seq.
WITH e AS (
  SELECT order_id, seq, epoch_s, trim(event_type, ' ') AS et FROM order_events
  WHERE trim(event_type, ' ') IN ('create', 'pay') AND order_id IS NOT NULL AND epoch_s IS NOT NULL),
c AS (SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) AS c_t, arg_min(seq, (epoch_s, seq)) AS c_seq, min(seq) AS c_first
      FROM e WHERE et = 'create' GROUP BY order_id),
p AS (SELECT order_id, arg_min(epoch_s, (epoch_s, seq)) AS p_t, arg_min(seq, (epoch_s, seq)) AS p_seq, min(seq) AS p_first
      FROM e WHERE et = 'pay' GROUP BY order_id),
s AS (SELECT coalesce(c.order_id, p.order_id) AS order_id, c_t, c_seq, c_first, p_t, p_seq, p_first
      FROM c FULL OUTER JOIN p ON c.order_id = p.order_id)
SELECT order_id, CASE WHEN p_t IS NOT NULL AND p_t <= c_t + 900 THEN 'order payed successfully' ELSE 'order timeout' END AS msg
FROM s WHERE c_t IS NOT NULL AND (p_first IS NULL OR p_first >= c_first)
