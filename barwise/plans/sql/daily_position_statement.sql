-- with: daily_series, ledger
, contracts AS (
  SELECT order_symbol, arg_min(struct_pack(s := symbol, pv := point_value, fee := fee_per_trade), symbol) AS c
  FROM instruments GROUP BY order_symbol
),
marked AS (
  SELECT p.strategy, p.symbol, CAST(d.ts AS DATE) AS trade_date, any_value(d.close) AS close,
         any_value(coalesce(k.c.pv, 50.0)) AS pv, any_value(coalesce(k.c.fee, 50.0)) AS fee,
         coalesce(sum((p.sell_price - p.buy_price) * p.size) FILTER (WHERE p.close_ts <= d.ts + INTERVAL 825 MINUTE), 0.0) AS realised,
         count(*) FILTER (WHERE p.close_ts <= d.ts + INTERVAL 825 MINUTE) AS n_closed,
         coalesce(sum(CASE WHEN p.direction = 1 THEN -p.size ELSE p.size END)
                  FILTER (WHERE p.close_ts IS NULL OR p.close_ts > d.ts + INTERVAL 825 MINUTE), 0) AS position,
         coalesce(sum((d.close - p.open_price) * CASE WHEN p.direction = 1 THEN -p.size ELSE p.size END)
                  FILTER (WHERE p.close_ts IS NULL OR p.close_ts > d.ts + INTERVAL 825 MINUTE), 0.0) AS unrealised
  FROM pairs2 p LEFT JOIN contracts k ON k.order_symbol = p.symbol
  JOIN morning_daily d ON d.symbol = upper(trim(coalesce(k.c.s, p.symbol))) AND p.open_ts <= d.ts + INTERVAL 825 MINUTE
  GROUP BY ALL
)
SELECT strategy, symbol, trade_date, CAST(position AS INTEGER) AS position, close, realised, unrealised,
       (realised + unrealised) * pv - fee * n_closed AS equity
FROM marked
