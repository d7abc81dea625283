SELECT order_id, code,
       CASE WHEN code BETWEEN 10000 AND 10009 THEN 'long_open' WHEN code >= 10010 THEN 'short_open' ELSE 'exit' END AS code_class
FROM order_ledger
