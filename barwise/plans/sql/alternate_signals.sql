-- with: daily_series, backtest
SELECT symbol, ts, close, action, code, 2 AS size, position FROM changes
