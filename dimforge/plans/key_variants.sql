WITH keys AS (
  SELECT nullif(trim(insurance_number, {{WS}}), '') AS k FROM visit_feed
)
SELECT upper(regexp_replace(k, '[' || {{WS}} || ']', '', 'g')) AS folded_key,
  count(DISTINCT k)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM keys WHERE k IS NOT NULL GROUP BY 1 HAVING count(DISTINCT k) > 1
