-- with: ledger
SELECT * FROM pnl
