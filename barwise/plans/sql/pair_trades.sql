-- with: ledger
SELECT * FROM pairs2
