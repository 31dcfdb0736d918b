WITH {{FEED_CHECKS}},
src AS (
  SELECT md5(insurance_number || strftime(visit_date, '%Y-%m-%d')) AS id,
    md5(insurance_number) AS patient_id, full_name, address, telecom, marital_status, nationality,
    visit_date AS valid_from
  FROM (SELECT *, row_number() OVER (PARTITION BY insurance_number, visit_date
                                     ORDER BY feed_row DESC) AS rn
        FROM mart_rows WHERE visit_date IS NOT NULL) WHERE rn = 1
),
all_versions AS (
  SELECT id, patient_id, full_name, address, telecom, marital_status, nationality, valid_from
  FROM patient_history
  UNION ALL
  SELECT * FROM src WHERE id NOT IN (SELECT id FROM patient_history)
)
SELECT v.*, (SELECT min(n.valid_from) FROM all_versions n
             WHERE n.patient_id = v.patient_id AND n.valid_from > v.valid_from) AS valid_to
FROM all_versions v
