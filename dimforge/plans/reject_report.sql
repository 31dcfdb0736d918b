WITH {{FEED_CHECKS}}
SELECT 'total' AS category, 'read' AS label, count(*)::BIGINT AS rows FROM checked
UNION ALL
SELECT 'total', 'accepted', count(*) FILTER (WHERE reject_reason IS NULL) FROM checked
UNION ALL
SELECT 'total', 'rejected', count(*) FILTER (WHERE reject_reason IS NOT NULL) FROM checked
UNION ALL
SELECT 'reason', reject_reason, count(*) FROM checked WHERE reject_reason IS NOT NULL
GROUP BY reject_reason
