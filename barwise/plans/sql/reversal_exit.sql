-- with: daily_series, backtest
SELECT symbol, ts, close, 86 AS exit_code FROM warm WHERE same_day AND net_cross = 1 AND tod = 49200 AND NOT (is_settlement AND tod = 48300)
