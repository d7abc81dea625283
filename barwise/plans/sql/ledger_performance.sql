-- with: ledger
, costs AS (SELECT order_symbol, arg_min(struct_pack(pv := point_value, fee := fee_per_trade), symbol) AS c FROM instruments GROUP BY order_symbol)
SELECT s.strategy, s.symbol, count(pnl) AS n_trades, coalesce(sum(pnl), 0.0) AS sum_profit, sum(pnl) / nullif(count(pnl), 0) AS profit_per_trade,
       count(*) FILTER (WHERE pnl > 0) AS wins, count(*) FILTER (WHERE pnl <= 0) AS losses,
       100.0 * count(*) FILTER (WHERE pnl > 0) / nullif(count(pnl), 0) AS win_pct,
       count(pnl) * coalesce(any_value(c.c.fee), 50.0) AS fee_total,
       coalesce(sum(pnl), 0.0) * coalesce(any_value(c.c.pv), 50.0) - count(pnl) * coalesce(any_value(c.c.fee), 50.0) AS net_currency
FROM (SELECT DISTINCT strategy, symbol FROM order_ledger) s
LEFT JOIN pnl p USING (strategy, symbol)
LEFT JOIN costs c ON c.order_symbol = s.symbol
GROUP BY s.strategy, s.symbol
