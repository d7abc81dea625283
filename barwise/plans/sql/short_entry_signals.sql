-- with: daily_series, backtest
SELECT symbol, ts, close, 1 AS side, 2 AS size, 10010 AS code FROM warm WHERE same_day AND net_cross = -1
