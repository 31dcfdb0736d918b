SELECT 'visit_feed' AS table_name, CAST(feed_row AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM visit_feed GROUP BY feed_row HAVING feed_row IS NULL OR count(*) > 1
UNION ALL
SELECT 'patient_current' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM patient_current GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'patient_history' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM patient_history GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'load_control' AS table_name, CAST(table_name AS VARCHAR) AS key_value, count(*)::BIGINT AS rows FROM load_control GROUP BY table_name HAVING table_name IS NULL OR count(*) > 1
