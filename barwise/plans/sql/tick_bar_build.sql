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
b1_0 AS (
  SELECT symbol, 0 AS session, 1 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 60) + 60) % 60)) AS bucket
    FROM labelled WHERE session = 0
  )
  GROUP BY symbol, bucket
),
b1_1 AS (
  SELECT symbol, 1 AS session, 1 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 60) + 60) % 60)) AS bucket
    FROM labelled WHERE session = 1
  )
  GROUP BY symbol, bucket
),
b5_0 AS (
  SELECT symbol, 0 AS session, 5 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 300) + 300) % 300)) AS bucket
    FROM labelled WHERE session = 0
  )
  GROUP BY symbol, bucket
),
b5_1 AS (
  SELECT symbol, 1 AS session, 5 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 300) + 300) % 300)) AS bucket
    FROM labelled WHERE session = 1
  )
  GROUP BY symbol, bucket
),
b15_0 AS (
  SELECT symbol, 0 AS session, 15 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 900) + 900) % 900)) AS bucket
    FROM labelled WHERE session = 0
  )
  GROUP BY symbol, bucket
),
b15_1 AS (
  SELECT symbol, 1 AS session, 15 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 900) + 900) % 900)) AS bucket
    FROM labelled WHERE session = 1
  )
  GROUP BY symbol, bucket
),
b30_0 AS (
  SELECT symbol, 0 AS session, 30 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 900) % 1800) + 1800) % 1800)) AS bucket
    FROM labelled WHERE session = 0
  )
  GROUP BY symbol, bucket
),
b30_1 AS (
  SELECT symbol, 1 AS session, 30 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 1800) + 1800) % 1800)) AS bucket
    FROM labelled WHERE session = 1
  )
  GROUP BY symbol, bucket
),
b60_0 AS (
  SELECT symbol, 0 AS session, 60 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 2700) % 3600) + 3600) % 3600)) AS bucket
    FROM labelled WHERE session = 0
  )
  GROUP BY symbol, bucket
),
b60_1 AS (
  SELECT symbol, 1 AS session, 60 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 3600) + 3600) % 3600)) AS bucket
    FROM labelled WHERE session = 1
  )
  GROUP BY symbol, bucket
),
tick_daily AS (
  SELECT symbol, session, 0 AS interval_min,
         CAST(trading_date AS TIMESTAMP) + to_seconds(CASE WHEN session = 1 THEN 18000 ELSE 0 END) AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM labelled WHERE session IS NOT NULL
  GROUP BY symbol, session, trading_date
)
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b1_0
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b1_1
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b5_0
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b5_1
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b15_0
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b15_1
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b30_0
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b30_1
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b60_0
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM b60_1
UNION ALL
SELECT symbol, session, interval_min, ts, open, high, low, close, volume, open_interest FROM tick_daily
