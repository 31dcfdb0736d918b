WITH {{FEED_CHECKS}},
cur_src AS (
  SELECT md5(insurance_number) AS id, full_name, birth_date, gender, address, telecom,
    marital_status, insurance_number, nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY insurance_number
                               ORDER BY visit_date DESC NULLS LAST, feed_row DESC) AS rn
        FROM mart_rows) WHERE rn = 1
),
hist_src AS (
  SELECT md5(insurance_number || strftime(visit_date, '%Y-%m-%d')) AS id,
    md5(insurance_number) AS patient_id, full_name, address, telecom, marital_status, nationality,
    visit_date AS valid_from,
    lead(visit_date) OVER (PARTITION BY insurance_number ORDER BY visit_date) AS valid_to
  FROM (SELECT *, row_number() OVER (PARTITION BY insurance_number, visit_date
                                     ORDER BY feed_row DESC) AS rn
        FROM mart_rows WHERE visit_date IS NOT NULL) WHERE rn = 1
),
cur_actions AS (
  SELECT CASE WHEN t.id IS NULL THEN 'inserted' WHEN s.id IS NULL THEN 'retained'
              WHEN t.full_name IS DISTINCT FROM s.full_name OR t.address IS DISTINCT FROM s.address OR t.telecom IS DISTINCT FROM s.telecom OR t.marital_status IS DISTINCT FROM s.marital_status OR t.nationality IS DISTINCT FROM s.nationality THEN 'updated' ELSE 'unchanged' END AS action
  FROM patient_current t FULL OUTER JOIN cur_src s ON t.id = s.id
),
hist_actions AS (
  SELECT CASE WHEN t.id IS NULL THEN 'inserted' WHEN s.id IS NULL THEN 'retained'
              WHEN t.valid_to IS DISTINCT FROM s.valid_to THEN 'updated' ELSE 'unchanged' END AS action
  FROM patient_history t FULL OUTER JOIN hist_src s ON t.id = s.id
),
grid AS (
  SELECT * FROM (VALUES ('patient_current'), ('patient_history')) a(table_name),
    (VALUES ('inserted'), ('updated'), ('unchanged'), ('retained')) b(action)
),
counted AS (
  SELECT 'patient_current' AS table_name, action, count(*) AS n FROM cur_actions GROUP BY action
  UNION ALL
  SELECT 'patient_history', action, count(*) FROM hist_actions GROUP BY action
)
SELECT g.table_name, g.action, coalesce(c.n, 0)::BIGINT AS rows
FROM grid g LEFT JOIN counted c USING (table_name, action)
