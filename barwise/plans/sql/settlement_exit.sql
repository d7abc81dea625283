-- with: daily_series, backtest
SELECT symbol, ts, close, 88 AS exit_code FROM warm WHERE same_day AND is_settlement AND tod = 48300
