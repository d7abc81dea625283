WITH first_print AS (
  SELECT tick_id,
         arg_min(struct_pack(symbol := symbol, ts := ts, price := price, volume := volume, recv_ts := recv_ts), recv_ts) AS r
  FROM ticks GROUP BY tick_id
),
prints AS (
  SELECT tick_id, upper(trim(r.symbol)) AS symbol, r.ts AS ts, r.price AS price, r.volume AS volume, r.recv_ts AS recv_ts
  FROM first_print
),
valid AS (
  SELECT * FROM prints WHERE price IS NOT NULL AND price > 0 AND volume IS NOT NULL AND volume >= 1
),
labelled AS (
  SELECT *,
         CASE WHEN tod >= 31500 AND tod < 49500 THEN 0 WHEN tod >= 54000 OR tod <= 18000 THEN 1 END AS session,
         CASE WHEN tod <= 18000 THEN CAST(ts AS DATE) - 1 ELSE CAST(ts AS DATE) END AS trading_date
  FROM (SELECT *, hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS tod FROM valid)
),
tick_daily AS (
  SELECT symbol, session, 0 AS interval_min,
         CAST(trading_date AS TIMESTAMP) + to_seconds(CASE WHEN session = 1 THEN 18000 ELSE 0 END) AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM labelled WHERE session IS NOT NULL
  GROUP BY symbol, session, trading_date
)
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM tick_daily
