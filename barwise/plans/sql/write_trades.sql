-- with: ledger
SELECT strategy, symbol, buy_ts, sell_ts, buy_price, sell_price, direction, size, open_code, exit_code, (sell_price - buy_price) * size AS pnl FROM pairs2 WHERE close_ts IS NOT NULL
