-- with: daily_series, ledger
, contracts AS (SELECT order_symbol, min(symbol) AS contract FROM instruments GROUP BY order_symbol),
orders AS (
  SELECT o.*, o.signal_ts + INTERVAL 5 MINUTE AS bar_end, upper(trim(coalesce(k.contract, o.symbol))) AS contract
  FROM ledger_rows o LEFT JOIN contracts k ON k.order_symbol = o.symbol
),
arrived AS (
  SELECT o.order_id, min(t.recv_ts) AS recv_ts FROM orders o JOIN valid t ON t.symbol = o.contract AND t.ts >= o.bar_end GROUP BY o.order_id
),
timed AS (
  SELECT o.*, greatest(epoch_us(inserted_at) - epoch_us(bar_end), 0) AS late, epoch_us(a.recv_ts) - epoch_us(bar_end) AS waited
  FROM orders o LEFT JOIN arrived a USING (order_id)
),
split AS (SELECT *, CASE WHEN waited IS NULL THEN late ELSE least(greatest(waited, 0), late) END AS no_tick FROM timed)
SELECT order_id, strategy, symbol, signal_ts, late / 1e6 AS delay_s, no_tick / 1e6 AS no_tick_s, (late - no_tick) / 1e6 AS program_s,
       CASE WHEN late = 0 THEN NULL WHEN no_tick >= late - no_tick THEN 'no_tick' ELSE 'program' END AS cause
FROM split
