SELECT symbol, session, trade_date,
       CAST(trade_date AS TIMESTAMP) + to_seconds(CASE WHEN session = 1 THEN 18000 ELSE 0 END) AS ts, close
FROM daily_quotes
