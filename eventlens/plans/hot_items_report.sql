-- One text leaderboard per hot-items window.
WITH views AS (
  SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior
  WHERE trim(behavior, ' ') = 'pv' AND epoch_s IS NOT NULL
), counts AS (
  SELECT (epoch_s // 300 + i) * 300 AS window_end, item_id, count(*) AS cnt
  FROM views CROSS JOIN range(1, 13) r(i)
  GROUP BY ALL
), ranked AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank, item_id, cnt
  FROM counts QUALIFY rank <= 3
)
SELECT window_end,
       '时间: ' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rank || ':商品ID=' || item_id || '浏览量=' || cnt || chr(10), '' ORDER BY rank)
       || repeat('=', 43) AS report
FROM ranked
GROUP BY window_end
