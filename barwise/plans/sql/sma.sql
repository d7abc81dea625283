-- with: daily_series
SELECT symbol, ts, close, CASE WHEN count(close) OVER w = 6 THEN avg(close) OVER w END AS sma
FROM morning_daily WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
