-- with: daily_series, backtest
SELECT symbol, ts, close, ema_fast AS ema FROM features_flagged
