-- with: daily_series, backtest
SELECT count(pnl) AS n_trades, coalesce(sum(pnl), 0.0) AS sum_profit, sum(pnl) / nullif(count(pnl), 0) AS profit_per_trade,
       count(*) FILTER (WHERE pnl > 0) AS wins, count(*) FILTER (WHERE pnl <= 0) AS losses,
       100.0 * count(*) FILTER (WHERE pnl > 0) / nullif(count(pnl), 0) AS win_pct,
       count(pnl) * 50.0 AS fee_total, coalesce(sum(pnl), 0.0) * 50.0 - count(pnl) * 50.0 AS net_currency
FROM trades WHERE pnl IS NOT NULL
