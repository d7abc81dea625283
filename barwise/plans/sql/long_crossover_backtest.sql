WITH RECURSIVE first_print AS (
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
bars AS (
  SELECT symbol, 0 AS session, 5 AS interval_min, bucket AS ts,
         first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(volume) AS volume, -1 AS open_interest
  FROM (
    SELECT *, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds((tod - (((tod - 0) % 300) + 300) % 300)) AS bucket
    FROM labelled WHERE session = 0
  )
  GROUP BY symbol, bucket
),
numbered AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
         sum(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs
  FROM bars
),
ema_rec AS (
  SELECT symbol, rn,
         CASE WHEN rn = 80 THEN cs / 80 END AS ema_fast,
         CASE WHEN rn = 200 THEN cs / 200 END AS ema_slow
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn,
         CASE WHEN n.rn < 80 THEN NULL WHEN n.rn = 80 THEN n.cs / 80
              ELSE (2.0 / 81) * n.close + (1 - (2.0 / 81)) * e.ema_fast END,
         CASE WHEN n.rn < 200 THEN NULL WHEN n.rn = 200 THEN n.cs / 200
              ELSE (2.0 / 201) * n.close + (1 - (2.0 / 201)) * e.ema_slow END
  FROM ema_rec e JOIN numbered n ON n.symbol = e.symbol AND n.rn = e.rn + 1
),
signed AS (
  SELECT n.symbol, n.ts, n.close, n.rn, e.ema_fast, e.ema_slow, sign(round(e.ema_fast - e.ema_slow, 9)) AS sg
  FROM numbered n JOIN ema_rec e USING (symbol, rn)
),
crossed AS (
  SELECT *,
         CASE WHEN sg > 0 AND prev < 0 THEN 1 WHEN sg < 0 AND prev > 0 THEN -1 ELSE 0 END AS "cross"
  FROM (
    SELECT *, last_value(CASE WHEN sg <> 0 THEN sg END IGNORE NULLS)
                OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM signed
  )
),
netted AS (
  SELECT *, sum("cross") OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 79 PRECEDING AND CURRENT ROW) AS net_cross
  FROM crossed
),
daily_sma AS (
  SELECT symbol, ts, close, CASE WHEN count(close) OVER w = 6 THEN avg(close) OVER w END AS sma,
         ts + INTERVAL 13 HOUR + INTERVAL 45 MINUTE AS visible_ts
  FROM morning_daily
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
),
aligned AS (
  SELECT n.*, d.sma AS daily_sma
  FROM netted n ASOF LEFT JOIN daily_sma d ON n.symbol = d.symbol AND n.ts >= d.visible_ts
),
settle_cal AS (
  SELECT month, min(day) AS settlement_date
  FROM (
    SELECT month, CAST(d AS DATE) AS day
    FROM (
      SELECT CAST(m AS DATE) AS month,
             CAST(m AS DATE) + CAST((3 - dayofweek(CAST(m AS DATE)) + 7) % 7 AS INTEGER) + 14 AS third
      FROM generate_series((SELECT date_trunc('month', min(trading_date)) FROM labelled WHERE session = 0), (SELECT date_trunc('month', max(trading_date)) FROM labelled), INTERVAL 1 MONTH) g(m)
    ), generate_series(CAST(third AS TIMESTAMP), CAST(third AS TIMESTAMP) + INTERVAL 60 DAY, INTERVAL 1 DAY) s(d)
  )
  WHERE dayofweek(day) BETWEEN 1 AND 5
    AND day NOT IN (SELECT holiday_date FROM holidays WHERE full_day)
  GROUP BY month
),
features AS (
  SELECT a.symbol, a.ts, a.close,
         CASE WHEN hour(a.ts) * 3600 + minute(a.ts) * 60 + second(a.ts) <= 18000 THEN CAST(a.ts AS DATE) - 1 ELSE CAST(a.ts AS DATE) END AS trading_date,
         hour(a.ts) * 3600 + minute(a.ts) * 60 + second(a.ts) AS tod,
         a.ema_fast, a.ema_slow, a."cross", CAST(a.net_cross AS INTEGER) AS net_cross, a.daily_sma,
         EXISTS (SELECT 1 FROM morning_daily d WHERE d.symbol = a.symbol AND CAST(d.ts AS DATE) = CAST(a.ts AS DATE)) AS same_day,
         a.rn
  FROM aligned a
),
features_flagged AS (
  SELECT f.*, coalesce(f.trading_date = c.settlement_date, false) AS is_settlement
  FROM features f LEFT JOIN settle_cal c ON c.month = date_trunc('month', f.trading_date)
),
warm AS (
  SELECT * FROM features_flagged
  WHERE ema_fast IS NOT NULL AND ema_slow IS NOT NULL AND daily_sma IS NOT NULL
),
cand0 AS (
  SELECT w.*, coalesce(i.order_symbol, w.symbol) AS order_symbol,
         same_day AND net_cross = 1 AS entry_c,
         same_day AND is_settlement AND tod = 48300 AS settle_c,
         same_day AND net_cross = 1 AND tod = 49200 AND NOT (same_day AND is_settlement AND tod = 48300) AS close_c
  FROM warm w LEFT JOIN instruments i ON i.symbol = w.symbol
),
cand AS (
  SELECT * FROM cand0 AS cand
),
gated AS (
  SELECT cand.*, entry_c AND true AS entry_g, settle_c AND true AS settle_g, close_c AND true AS close_g,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k
  FROM cand
),
pos_rec AS (
  SELECT symbol, k, ts, close, order_symbol, settle_g,
         CASE WHEN entry_g THEN 1 ELSE 0 END AS position,
         entry_g AS changed
  FROM gated WHERE k = 1
  UNION ALL
  SELECT g.symbol, g.k, g.ts, g.close, g.order_symbol, g.settle_g,
         CASE WHEN p.position = 0 AND g.entry_g THEN 1 WHEN p.position = 1 AND (g.settle_g OR g.close_g) THEN 0 ELSE p.position END,
         (p.position = 0 AND g.entry_g) OR (p.position = 1 AND (g.settle_g OR g.close_g))
  FROM pos_rec p JOIN gated g ON g.symbol = p.symbol AND g.k = p.k + 1
),
changes AS (
  SELECT symbol, ts, close, order_symbol,
         CASE WHEN position = 1 THEN 'entry' ELSE 'exit' END AS action,
         CASE WHEN position = 1 THEN 10000 WHEN settle_g THEN 88 ELSE 86 END AS code,
         position
  FROM pos_rec WHERE changed
),
orders AS (
  SELECT 'EmaTrendLong' AS strategy, order_symbol AS symbol, ts AS signal_ts,
         CASE WHEN action = 'entry' THEN 0 ELSE 1 END AS side,
         2 AS size, close AS price, 'M' AS deal_price, 0 AS day_trade, 1 AS time_in_force, code
  FROM changes
),
trades AS (
  SELECT symbol, 0 AS direction, 2 AS size, ts AS open_ts, close AS open_price, code AS open_code,
         nxt.ts AS close_ts, nxt.close AS close_price, nxt.code AS exit_code,
         1 * (nxt.close - close) * 2 AS pnl
  FROM (SELECT *, lead(struct_pack(ts := ts, close := close, code := code)) OVER (PARTITION BY symbol ORDER BY ts) AS nxt FROM changes)
  WHERE action = 'entry'
),
perf AS (
  SELECT s.symbol, count(t.pnl) AS n_trades, coalesce(sum(t.pnl), 0.0) AS sum_profit,
         sum(t.pnl) / nullif(count(t.pnl), 0) AS profit_per_trade,
         count(*) FILTER (WHERE t.pnl > 0) AS wins, count(*) FILTER (WHERE t.pnl <= 0) AS losses,
         100.0 * count(*) FILTER (WHERE t.pnl > 0) / nullif(count(t.pnl), 0) AS win_pct,
         count(t.pnl) * coalesce(any_value(i.fee_per_trade), 50.0) AS fee_total,
         coalesce(sum(t.pnl), 0.0) * coalesce(any_value(i.point_value), 50.0) - count(t.pnl) * coalesce(any_value(i.fee_per_trade), 50.0) AS net_currency
  FROM (SELECT DISTINCT symbol FROM bars) s
  LEFT JOIN trades t ON t.symbol = s.symbol
  LEFT JOIN instruments i ON i.symbol = s.symbol
  GROUP BY s.symbol
)
SELECT * FROM perf
