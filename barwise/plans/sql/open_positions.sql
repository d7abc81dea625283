-- with: ledger
SELECT strategy, symbol, t.direction, t.size, t.open_ts, t.open_price, t.open_code
FROM (SELECT strategy, symbol, arg_max(struct_pack(direction := direction, size := size, open_ts := open_ts, open_price := open_price,
                                                   open_code := open_code, close_ts := close_ts), open_ts) AS t
      FROM pairs2 GROUP BY strategy, symbol)
WHERE t.close_ts IS NULL
