SELECT 'visit_feed' AS table_name, count(*)::BIGINT AS rows FROM visit_feed
UNION ALL
SELECT 'feed_lines' AS table_name, count(*)::BIGINT AS rows FROM feed_lines
UNION ALL
SELECT 'patient_current' AS table_name, count(*)::BIGINT AS rows FROM patient_current
UNION ALL
SELECT 'patient_history' AS table_name, count(*)::BIGINT AS rows FROM patient_history
UNION ALL
SELECT 'load_control' AS table_name, count(*)::BIGINT AS rows FROM load_control
UNION ALL
SELECT 'quality_checks' AS table_name, count(*)::BIGINT AS rows FROM quality_checks
