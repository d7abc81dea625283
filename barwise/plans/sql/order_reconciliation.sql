-- with: daily_series, backtest
, recorded AS (
  SELECT arg_min(struct_pack(order_id := order_id, price := price), order_id) AS r, symbol, signal_ts, side, code
  FROM order_ledger WHERE strategy = 'EmaFadeShort' GROUP BY symbol, signal_ts, side, code
)
SELECT coalesce(r.symbol, o.symbol) AS symbol, coalesce(r.signal_ts, o.signal_ts) AS signal_ts, coalesce(r.side, o.side) AS side,
       coalesce(r.code, o.code) AS code,
       CASE WHEN r.symbol IS NOT NULL AND o.symbol IS NOT NULL THEN 'both' WHEN r.symbol IS NOT NULL THEN 'ledger_only' ELSE 'backtest_only' END AS status,
       r.r.order_id AS ledger_order_id, r.r.price AS ledger_price, o.price AS backtest_price
FROM recorded r FULL OUTER JOIN orders o
  ON r.symbol = o.symbol AND r.signal_ts = o.signal_ts AND r.side = o.side AND r.code = o.code
