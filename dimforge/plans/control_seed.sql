SELECT table_name, strategy, updated_at FROM load_control
UNION ALL
SELECT t.table_name, 'truncate_insert', current_timestamp
FROM (VALUES ('patient_current'), ('patient_history')) t(table_name)
WHERE t.table_name NOT IN (SELECT table_name FROM load_control)
