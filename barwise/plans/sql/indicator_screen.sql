-- with: daily_series, backtest
, horizons AS (SELECT unnest([1, 12, 60]) AS horizon),
numbered_bars AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k FROM features_flagged),
moves AS (
  SELECT a.*, h.horizon, round(b.close / nullif(a.close, 0) - 1, 9) AS move
  FROM numbered_bars a CROSS JOIN horizons h LEFT JOIN numbered_bars b ON b.symbol = a.symbol AND b.k = a.k + h.horizon
),
named AS (
  SELECT symbol, horizon, move, 'ema_gap' AS indicator, round(ema_fast / nullif(ema_slow, 0) - 1, 9) AS v FROM moves
  UNION ALL SELECT symbol, horizon, move, 'daily_gap', round(close / nullif(daily_sma, 0) - 1, 9) FROM moves
  UNION ALL SELECT symbol, horizon, move, 'net_cross', net_cross FROM moves
),
ranked AS (
  SELECT symbol, indicator, horizon, v, move,
         rank() OVER (PARTITION BY symbol, indicator, horizon ORDER BY v) + (count(*) OVER (PARTITION BY symbol, indicator, horizon, v) - 1) / 2.0 AS a,
         rank() OVER (PARTITION BY symbol, indicator, horizon ORDER BY move) + (count(*) OVER (PARTITION BY symbol, indicator, horizon, move) - 1) / 2.0 AS b
  FROM named WHERE v IS NOT NULL AND move IS NOT NULL
),
scored AS (
  SELECT symbol, indicator, horizon, count(*) AS n_bars,
         CASE WHEN count(*) >= 3 AND min(v) < max(v) AND min(move) < max(move) THEN corr(a, b) END AS rank_corr
  FROM ranked GROUP BY ALL
)
SELECT n.symbol, n.indicator, n.horizon, coalesce(s.n_bars, 0) AS n_bars, s.rank_corr
FROM (SELECT DISTINCT symbol, indicator, horizon FROM named) n LEFT JOIN scored s USING (symbol, indicator, horizon)
