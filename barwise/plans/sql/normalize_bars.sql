SELECT symbol, session, CAST(trade_date AS TIMESTAMP) AS ts, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
       CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, volume, -1 AS open_interest
FROM daily_quotes
