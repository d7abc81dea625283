-- with: daily_series, backtest
SELECT symbol, ts, close, 0 AS side, 2 AS size, 10000 AS code FROM warm WHERE same_day AND net_cross = 1
