SELECT t.table_name, c.strategy, c.strategy = 'truncate_insert' AS clears_history
FROM (VALUES ('patient_current'), ('patient_history')) t(table_name)
LEFT JOIN load_control c ON c.table_name = t.table_name
