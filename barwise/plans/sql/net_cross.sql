-- with: daily_series, backtest
SELECT symbol, ts, net_cross FROM features_flagged
