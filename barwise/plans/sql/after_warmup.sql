-- with: daily_series, backtest
SELECT symbol, ts, close, trading_date, tod, ema_fast, ema_slow, "cross", net_cross, daily_sma, same_day, is_settlement FROM warm
