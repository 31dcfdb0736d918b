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
)
SELECT 'patient_current' AS table_name, (SELECT count(*) FROM patient_current)::BIGINT AS rows_before,
  (SELECT count(*) FROM (SELECT id FROM patient_current UNION SELECT id FROM cur_src))::BIGINT AS rows_after,
  ((SELECT count(*) FROM (SELECT id FROM patient_current UNION SELECT id FROM cur_src))
   - (SELECT count(*) FROM patient_current))::BIGINT AS net_change
UNION ALL
SELECT 'patient_history', (SELECT count(*) FROM patient_history)::BIGINT,
  (SELECT count(*) FROM (SELECT id FROM patient_history UNION SELECT id FROM hist_src))::BIGINT,
  ((SELECT count(*) FROM (SELECT id FROM patient_history UNION SELECT id FROM hist_src))
   - (SELECT count(*) FROM patient_history))::BIGINT
