-- with: ledger
SELECT strategy, symbol, open_ts, close_ts, pnl, sum(pnl) OVER (PARTITION BY strategy, symbol ORDER BY close_ts, open_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl FROM pnl
