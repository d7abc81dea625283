SELECT l.order_id, l.strategy, l.symbol, l.signal_ts, count(q.notify_id) AS n_attempts, max(q.created_ts) AS last_created_ts
FROM order_ledger l LEFT JOIN notifications q ON q.order_id = l.order_id
GROUP BY l.order_id, l.strategy, l.symbol, l.signal_ts
HAVING count(*) FILTER (WHERE q.result = 0) = 0
