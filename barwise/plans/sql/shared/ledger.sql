compacted AS (
  SELECT arg_min(struct_pack(order_id := order_id, size := size, price := price, deal_price := deal_price, day_trade := day_trade,
                             time_in_force := time_in_force, inserted_at := inserted_at), order_id) AS r,
         strategy, symbol, signal_ts, side, code
  FROM order_ledger GROUP BY strategy, symbol, signal_ts, side, code
),
ledger_rows AS (
  SELECT r.order_id AS order_id, strategy, symbol, signal_ts, side, r.size AS size, r.price AS price, r.deal_price AS deal_price,
         r.day_trade AS day_trade, r.time_in_force AS time_in_force, code, r.inserted_at AS inserted_at
  FROM compacted
),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY strategy, symbol ORDER BY signal_ts, order_id) AS k FROM ledger_rows
),
walk AS (
  SELECT strategy, symbol, k, CASE WHEN code >= 10000 THEN 1 ELSE 0 END AS open_now,
         CASE WHEN code >= 10000 THEN k END AS open_k
  FROM seq WHERE k = 1
  UNION ALL
  SELECT s.strategy, s.symbol, s.k,
         CASE WHEN w.open_now = 0 AND s.code >= 10000 THEN 1 WHEN w.open_now = 1 AND s.code < 10000 THEN 0 ELSE w.open_now END,
         CASE WHEN w.open_now = 0 AND s.code >= 10000 THEN s.k ELSE w.open_k END
  FROM walk w JOIN seq s ON s.strategy = w.strategy AND s.symbol = w.symbol AND s.k = w.k + 1
),
opens AS (
  SELECT s.* FROM seq s JOIN walk w USING (strategy, symbol, k) WHERE w.open_k = s.k
),
closes AS (
  SELECT w.open_k, s.* FROM walk w JOIN seq s USING (strategy, symbol, k)
  JOIN walk p ON p.strategy = w.strategy AND p.symbol = w.symbol AND p.k = w.k - 1
  WHERE p.open_now = 1 AND w.open_now = 0
),
pairs AS (
  SELECT o.strategy, o.symbol, CASE WHEN o.code >= 10010 THEN 1 ELSE 0 END AS direction, o.size, o.signal_ts AS open_ts,
         o.price AS open_price, o.code AS open_code, c.signal_ts AS close_ts, c.price AS close_price, c.code AS exit_code
  FROM opens o LEFT JOIN closes c ON c.strategy = o.strategy AND c.symbol = o.symbol AND c.open_k = o.k
),
pairs2 AS (
  SELECT *,
         CASE WHEN direction = 0 THEN open_ts ELSE close_ts END AS buy_ts,
         CASE WHEN direction = 0 THEN open_price ELSE close_price END AS buy_price,
         CASE WHEN direction = 0 THEN close_ts ELSE open_ts END AS sell_ts,
         CASE WHEN direction = 0 THEN close_price ELSE open_price END AS sell_price
  FROM pairs
),
pnl AS (
  SELECT strategy, symbol, open_ts, close_ts, open_code, exit_code, (sell_price - buy_price) * size AS pnl
  FROM pairs2 WHERE close_ts IS NOT NULL
)
