-- with: daily_series, backtest
SELECT * FROM orders o WHERE NOT EXISTS (
  SELECT 1 FROM order_ledger l WHERE l.strategy = o.strategy AND l.symbol = o.symbol AND l.signal_ts = o.signal_ts AND l.side = o.side AND l.code = o.code)
