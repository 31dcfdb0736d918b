WITH {{FEED_CHECKS}},
src AS (
  SELECT md5(insurance_number || strftime(visit_date, '%Y-%m-%d')) AS id,
    md5(insurance_number) AS patient_id, full_name, address, telecom, marital_status, nationality,
    visit_date AS valid_from,
    lead(visit_date) OVER (PARTITION BY insurance_number ORDER BY visit_date) AS valid_to
  FROM (SELECT *, row_number() OVER (PARTITION BY insurance_number, visit_date
                                     ORDER BY feed_row DESC) AS rn
        FROM mart_rows WHERE visit_date IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(t.id, s.id) AS id,
  CASE WHEN t.id IS NOT NULL THEN t.patient_id ELSE s.patient_id END AS patient_id,
  CASE WHEN t.id IS NOT NULL THEN t.full_name ELSE s.full_name END AS full_name,
  CASE WHEN t.id IS NOT NULL THEN t.address ELSE s.address END AS address,
  CASE WHEN t.id IS NOT NULL THEN t.telecom ELSE s.telecom END AS telecom,
  CASE WHEN t.id IS NOT NULL THEN t.marital_status ELSE s.marital_status END AS marital_status,
  CASE WHEN t.id IS NOT NULL THEN t.nationality ELSE s.nationality END AS nationality,
  CASE WHEN t.id IS NOT NULL THEN t.valid_from ELSE s.valid_from END AS valid_from,
  CASE WHEN s.id IS NOT NULL AND (t.id IS NULL OR t.valid_to IS DISTINCT FROM s.valid_to) THEN s.valid_to ELSE t.valid_to END AS valid_to
FROM patient_history t FULL OUTER JOIN src s ON t.id = s.id
