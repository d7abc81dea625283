-- with: settlement_rule
, notices AS (
  SELECT date_trunc('month', contract_month) AS month, settlement_date,
         row_number() OVER (PARTITION BY date_trunc('month', contract_month) ORDER BY published_at DESC, notice_id DESC) AS place
  FROM settlement_notices
)
SELECT c.month, coalesce(n.settlement_date, c.settlement_date) AS settlement_date,
       CASE WHEN n.settlement_date IS NULL THEN 'rule' ELSE 'published' END AS source
FROM cal c LEFT JOIN notices n ON n.month = c.month AND n.place = 1
