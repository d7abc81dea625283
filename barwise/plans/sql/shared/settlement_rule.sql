cal AS (
  SELECT month, min(day) AS settlement_date
  FROM (
    SELECT month, CAST(d AS DATE) AS day
    FROM (
      SELECT CAST(m AS DATE) AS month,
             CAST(m AS DATE) + CAST((3 - dayofweek(CAST(m AS DATE)) + 7) % 7 AS INTEGER) + 14 AS third
      FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) g(m)
    ), generate_series(CAST(third AS TIMESTAMP), CAST(third AS TIMESTAMP) + INTERVAL 60 DAY, INTERVAL 1 DAY) s(d)
  )
  WHERE dayofweek(day) BETWEEN 1 AND 5
    AND day NOT IN (SELECT holiday_date FROM holidays WHERE full_day)
  GROUP BY month
)
