-- with: daily_series
, numbered AS (
  SELECT symbol, ts, close, row_number() OVER w AS rn, avg(close) OVER w AS seed
  FROM history WHERE session = 0 WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
averaged AS (
  SELECT symbol, rn, CAST(NULL AS DOUBLE) AS fast, CAST(NULL AS DOUBLE) AS slow FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn, CASE WHEN n.rn = 5 THEN n.seed ELSE a.fast + (n.close - a.fast) * 2 / 6 END,
         CASE WHEN n.rn = 20 THEN n.seed ELSE a.slow + (n.close - a.slow) * 2 / 21 END
  FROM averaged a JOIN numbered n ON n.symbol = a.symbol AND n.rn = a.rn + 1
),
sides AS (
  SELECT symbol, n.rn, n.close, sign(round(fast - slow, 9)) AS side FROM numbered n JOIN averaged USING (symbol, rn)
  WHERE round(fast - slow, 9) <> 0
),
crosses AS (
  SELECT * FROM (SELECT *, lag(side) OVER (PARTITION BY symbol ORDER BY rn) AS earlier FROM sides) WHERE side <> earlier
),
trades AS (
  SELECT symbol, side * (lead(close) OVER (PARTITION BY symbol ORDER BY rn) - close) AS pnl FROM crosses
)
SELECT s.symbol, count(pnl) AS n_trades, coalesce(sum(pnl), 0.0) AS sum_profit, avg(pnl) AS profit_per_trade,
       count(*) FILTER (WHERE pnl > 0) AS wins, count(*) FILTER (WHERE pnl <= 0) AS losses,
       100.0 * count(*) FILTER (WHERE pnl > 0) / nullif(count(pnl), 0) AS win_pct,
       count(pnl) * coalesce(any_value(i.fee), 50.0) AS fee_total,
       coalesce(sum(pnl), 0.0) * coalesce(any_value(i.pv), 50.0) - count(pnl) * coalesce(any_value(i.fee), 50.0) AS net_currency
FROM (SELECT DISTINCT symbol FROM numbered) s LEFT JOIN trades t ON t.symbol = s.symbol
LEFT JOIN (SELECT symbol, min(point_value) AS pv, min(fee_per_trade) AS fee FROM instruments GROUP BY symbol) i ON i.symbol = s.symbol
GROUP BY s.symbol
