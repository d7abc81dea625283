-- with: ledger
SELECT * FROM ledger_rows
