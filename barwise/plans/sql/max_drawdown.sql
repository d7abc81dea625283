-- with: ledger
, running AS (
  SELECT *, sum(pnl) OVER w AS cum_pnl, greatest(0.0, max(sum_so_far) OVER w) AS peak
  FROM (SELECT *, sum(pnl) OVER (PARTITION BY strategy, symbol ORDER BY close_ts, open_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_so_far FROM pnl)
  WINDOW w AS (PARTITION BY strategy, symbol ORDER BY close_ts, open_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT strategy, symbol, count(*) AS n_trades, first(cum_pnl ORDER BY close_ts DESC, open_ts DESC) AS final_pnl, max(peak) AS peak_pnl,
       max(peak - cum_pnl) AS max_drawdown
FROM running GROUP BY strategy, symbol
