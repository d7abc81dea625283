-- with: daily_series, ledger
, contracts AS (
  SELECT order_symbol, arg_min(struct_pack(s := symbol, pv := point_value), symbol) AS c FROM instruments GROUP BY order_symbol
),
filled AS (
  SELECT o.order_id, arg_min(struct_pack(ts := t.ts, price := t.price), struct_pack(ts := t.ts, id := t.tick_id)) AS f
  FROM ledger_rows o LEFT JOIN contracts k ON k.order_symbol = o.symbol
  JOIN valid t ON t.symbol = upper(trim(coalesce(k.c.s, o.symbol))) AND t.ts BETWEEN o.inserted_at AND o.inserted_at + INTERVAL 300 MINUTE
  GROUP BY o.order_id
)
SELECT o.order_id, o.strategy, o.symbol, f.ts AS fill_ts, f.price AS fill_price,
       CASE WHEN side = 0 THEN f.price - o.price ELSE o.price - f.price END AS slippage,
       CASE WHEN side = 0 THEN f.price - o.price ELSE o.price - f.price END * o.size * coalesce(k.c.pv, 50.0) AS slippage_currency
FROM ledger_rows o LEFT JOIN filled USING (order_id) LEFT JOIN contracts k ON k.order_symbol = o.symbol
