-- with: daily_series
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM daily_series
