SELECT nullif(trim(insurance_number, {{WS}}), '') AS insurance_number, count(*)::BIGINT AS rows
FROM visit_feed GROUP BY 1 HAVING count(*) > 1
