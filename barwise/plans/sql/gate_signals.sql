-- with: daily_series, backtest
SELECT o.symbol, o.signal_ts, o.side,
  o.signal_ts >= TIMESTAMP '2026-03-27 09:00:00'
  OR EXISTS (SELECT 1 FROM order_ledger l WHERE l.signal_ts = o.signal_ts AND l.side = o.side AND l.symbol = o.symbol) AS passed
FROM orders o
