WITH acked AS (
  SELECT n.notify_id, n.order_id,
         CASE WHEN ok.order_id IS NOT NULL THEN 0 ELSE n.result END AS result,
         CASE WHEN ok.order_id IS NOT NULL THEN TIMESTAMP '2026-03-27 14:00:00' ELSE n.notify_ts END AS notify_ts,
         n.message, n.created_ts
  FROM notifications n
  LEFT JOIN (SELECT DISTINCT order_id FROM receipts WHERE upper(trim(status)) = 'OK') ok ON ok.order_id = n.order_id
)
SELECT * FROM acked
