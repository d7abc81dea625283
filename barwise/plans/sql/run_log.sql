SELECT TIMESTAMP '2026-03-27 14:00:00' AS exec_ts, 'PyStartegy' AS service, 'INFO' AS msg_type, m AS message
FROM (SELECT DISTINCT strategy FROM param_sets),
     (SELECT unnest(['3.1 ' || strategy || ' Starting', '3.3 ' || strategy || ' Finished']) AS m)
