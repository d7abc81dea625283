-- with: ledger
SELECT s.strategy, count(pnl) AS n_trades, coalesce(sum(pnl), 0.0) AS sum_profit, sum(pnl) / nullif(count(pnl), 0) AS profit_per_trade,
       count(*) FILTER (WHERE pnl > 0) AS wins, count(*) FILTER (WHERE pnl <= 0) AS losses,
       100.0 * count(*) FILTER (WHERE pnl > 0) / nullif(count(pnl), 0) AS win_pct
FROM (SELECT DISTINCT strategy FROM order_ledger) s LEFT JOIN pnl p USING (strategy) GROUP BY s.strategy
