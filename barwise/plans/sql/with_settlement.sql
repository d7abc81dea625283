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
b AS (
  SELECT symbol, 0 AS session, 5 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 300) + 300) % 300)) AS bucket
    FROM labelled WHERE session = 0
  )
  GROUP BY symbol, bucket
),
cal AS (
  SELECT month, min(day) AS settlement_date
  FROM (
    SELECT month, CAST(d AS DATE) AS day
    FROM (
      SELECT CAST(m AS DATE) AS month,
             CAST(m AS DATE) + CAST((3 - dayofweek(CAST(m AS DATE)) + 7) % 7 AS INTEGER) + 14 AS third
      FROM generate_series((SELECT date_trunc('month', min(trading_date)) FROM labelled WHERE session = 0), (SELECT date_trunc('month', max(trading_date)) FROM labelled WHERE session = 0), INTERVAL 1 MONTH) g(m)
    ), generate_series(CAST(third AS TIMESTAMP), CAST(third AS TIMESTAMP) + INTERVAL 60 DAY, INTERVAL 1 DAY) s(d)
  )
  WHERE dayofweek(day) BETWEEN 1 AND 5
    AND day NOT IN (SELECT holiday_date FROM holidays WHERE full_day)
  GROUP BY month
)
SELECT b.symbol, b.ts, coalesce(b.td = c.settlement_date, false) AS is_settlement
FROM (SELECT *, CASE WHEN hour(ts) * 3600 + minute(ts) * 60 + second(ts) <= 18000 THEN CAST(ts AS DATE) - 1 ELSE CAST(ts AS DATE) END AS td FROM b) b
LEFT JOIN cal c ON c.month = date_trunc('month', b.td)
