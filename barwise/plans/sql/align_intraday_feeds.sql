-- with: daily_series
, feed AS (
  SELECT m, symbol, CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds(CAST(31500 + ((tod - 31500) // (m * 60)) * m * 60 AS BIGINT)) AS label,
         first(price ORDER BY ts DESC, tick_id DESC) AS close
  FROM labelled, (VALUES (5), (15), (30), (60)) v(m)
  WHERE session = 0 GROUP BY ALL
),
done AS (SELECT *, label + to_minutes(m) AS done FROM feed),
days AS (SELECT symbol, CAST(ts AS DATE) AS label, close, date_trunc('day', ts) + INTERVAL 825 MINUTE AS done FROM morning_daily)
SELECT b.symbol, b.label AS ts, b.close, q.label AS ts_15, q.close AS close_15, h.label AS ts_30, h.close AS close_30,
       o.label AS ts_60, o.close AS close_60, d.label AS daily_date, d.close AS daily_close
FROM (SELECT * FROM feed WHERE m = 5) b
ASOF LEFT JOIN (SELECT * FROM done WHERE m = 15) q ON q.symbol = b.symbol AND q.done <= b.label
ASOF LEFT JOIN (SELECT * FROM done WHERE m = 30) h ON h.symbol = b.symbol AND h.done <= b.label
ASOF LEFT JOIN (SELECT * FROM done WHERE m = 60) o ON o.symbol = b.symbol AND o.done <= b.label
ASOF LEFT JOIN days d ON d.symbol = b.symbol AND d.done <= b.label
