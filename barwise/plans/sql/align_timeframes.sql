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
tick_daily AS (
  SELECT symbol, session, 0 AS interval_min,
         CAST(trading_date AS TIMESTAMP) + to_seconds(CASE WHEN session = 1 THEN 18000 ELSE 0 END) AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM labelled WHERE session IS NOT NULL
  GROUP BY symbol, session, trading_date
),
latest_quote AS (
  SELECT upper(trim(symbol)) AS symbol, session, trade_date,
         arg_max(struct_pack(o := open, h := high, l := low, c := close, v := volume), downloaded_at) AS r
  FROM daily_quotes GROUP BY 1, 2, 3
),
history AS (
  SELECT symbol, session, 0 AS interval_min,
         CAST(trade_date AS TIMESTAMP) + to_seconds(CASE WHEN session = 1 THEN 18000 ELSE 0 END) AS ts,
         CAST(r.o AS DOUBLE) AS open, CAST(r.h AS DOUBLE) AS high, CAST(r.l AS DOUBLE) AS low, CAST(r.c AS DOUBLE) AS close,
         r.v AS volume, -1 AS open_interest
  FROM latest_quote
),
daily_series AS (
  SELECT * FROM history h
  WHERE NOT EXISTS (SELECT 1 FROM tick_daily t WHERE t.symbol = h.symbol AND t.session = h.session AND t.ts = h.ts)
  UNION ALL
  SELECT * FROM tick_daily
),
morning_daily AS (SELECT symbol, ts, close FROM daily_series WHERE session = 0),
vis AS (SELECT symbol, CAST(ts AS DATE) AS daily_date, close AS daily_close, ts + INTERVAL 13 HOUR + INTERVAL 45 MINUTE AS visible_ts FROM morning_daily)
SELECT b.symbol, b.ts, v.daily_date, v.daily_close
FROM b ASOF LEFT JOIN vis v ON b.symbol = v.symbol AND b.ts >= v.visible_ts
