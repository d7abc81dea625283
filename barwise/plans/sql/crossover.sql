-- with: daily_series, backtest
SELECT symbol, ts, "cross" FROM features_flagged
