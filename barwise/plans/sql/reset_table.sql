SELECT * FROM (VALUES ('trace', 0), ('trades', 0), ('orders', 0)) t(table_name, rows_after)
