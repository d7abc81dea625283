-- with: ledger
SELECT s.strategy, count(pnl) AS n_trades, coalesce(sum(pnl), 0.0) AS sum_profit, count(pnl) * 50.0 AS fee_total,
       coalesce(sum(pnl), 0.0) * 50.0 - count(pnl) * 50.0 AS net_currency
FROM (SELECT DISTINCT strategy FROM order_ledger) s LEFT JOIN pnl p USING (strategy) GROUP BY s.strategy
