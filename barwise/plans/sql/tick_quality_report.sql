WITH per_tick AS (
  SELECT tick_id, count(*) AS copies,
         arg_min(struct_pack(symbol := symbol, ts := ts, price := price, volume := volume), recv_ts) AS r,
         min(recv_ts) AS first_recv
  FROM ticks GROUP BY tick_id
),
flagged AS (
  SELECT upper(trim(r.symbol)) AS symbol,
         CASE WHEN tod <= 18000 THEN CAST(r.ts AS DATE) - 1 ELSE CAST(r.ts AS DATE) END AS trading_date,
         copies, r.price IS NULL AS null_price, r.price IS NOT NULL AND r.price <= 0 AS bad_price,
         r.volume IS NULL OR r.volume < 1 AS bad_volume,
         first_recv - r.ts > INTERVAL 60 SECOND AS late,
         NOT ((tod >= 31500 AND tod < 49500) OR tod >= 54000 OR tod <= 18000) AS outside
  FROM (SELECT *, hour(r.ts) * 3600 + minute(r.ts) * 60 + second(r.ts) AS tod FROM per_tick)
)
SELECT symbol, trading_date, sum(copies) AS n_rows, sum(copies) - count(*) AS n_repeats,
       count(*) FILTER (WHERE null_price) AS n_null_price, count(*) FILTER (WHERE bad_price) AS n_bad_price,
       count(*) FILTER (WHERE bad_volume) AS n_bad_volume, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE outside) AS n_outside
FROM flagged GROUP BY symbol, trading_date
