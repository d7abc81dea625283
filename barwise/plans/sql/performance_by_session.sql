-- with: ledger
SELECT strategy, session, count(pnl) AS n_trades, coalesce(sum(pnl), 0.0) AS sum_profit, sum(pnl) / nullif(count(pnl), 0) AS profit_per_trade,
       count(*) FILTER (WHERE pnl > 0) AS wins, count(*) FILTER (WHERE pnl <= 0) AS losses,
       100.0 * count(*) FILTER (WHERE pnl > 0) / nullif(count(pnl), 0) AS win_pct
FROM (SELECT *, CASE WHEN tod >= 31500 AND tod < 49500 THEN 0 WHEN tod >= 54000 OR tod <= 18000 THEN 1 END AS session
      FROM (SELECT *, hour(open_ts) * 3600 + minute(open_ts) * 60 + second(open_ts) AS tod FROM pnl))
GROUP BY strategy, session
