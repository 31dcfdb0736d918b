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
SELECT id, patient_id, full_name, address, telecom, marital_status, nationality, valid_from, valid_to FROM patient_history
UNION ALL
SELECT id, patient_id, full_name, address, telecom, marital_status, nationality, valid_from, valid_to FROM src WHERE id NOT IN (SELECT id FROM patient_history)
