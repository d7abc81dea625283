-- with: daily_series, backtest
SELECT t.symbol, t.open_ts, t.close_ts, t.open_price, t.close_price, t.size, t.pnl,
       count(*) AS bars_held, (max(b.high) - t.open_price) * t.size AS max_adverse, (t.open_price - min(b.low)) * t.size AS max_favorable
FROM trades t JOIN bars b ON b.symbol = t.symbol AND b.ts > t.open_ts AND b.ts <= t.close_ts
WHERE t.close_ts IS NOT NULL
GROUP BY t.symbol, t.open_ts, t.close_ts, t.open_price, t.close_price, t.size, t.pnl
