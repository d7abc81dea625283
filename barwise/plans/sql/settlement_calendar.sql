-- with: settlement_rule
SELECT month, settlement_date FROM cal
