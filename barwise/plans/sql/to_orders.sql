-- with: daily_series, backtest
SELECT * FROM orders
