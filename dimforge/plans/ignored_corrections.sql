WITH {{FEED_CHECKS}},
latest AS (
  SELECT md5(insurance_number) AS id, * EXCLUDE (visit_date, feed_row) FROM mart_rows WHERE insurance_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY insurance_number ORDER BY visit_date DESC NULLS LAST, feed_row DESC) = 1
),
days AS (
  SELECT * FROM mart_rows WHERE visit_date IS NOT NULL AND insurance_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY insurance_number, visit_date ORDER BY feed_row DESC) = 1
),
versions AS (
  SELECT md5(insurance_number || strftime(visit_date, '%Y-%m-%d')) AS id, md5(insurance_number) AS patient_id,
    full_name, address, telecom, marital_status, nationality, visit_date AS valid_from,
    lead(visit_date) OVER (PARTITION BY insurance_number ORDER BY visit_date) AS valid_to
  FROM days
)
SELECT 'patient_current' AS table_name, s.id, 'birth_date' AS column_name, s.birth_date::VARCHAR AS stored_value, f.birth_date::VARCHAR AS feed_value
FROM patient_current s JOIN latest f USING (id) WHERE s.birth_date IS DISTINCT FROM f.birth_date
UNION ALL
SELECT 'patient_current' AS table_name, s.id, 'gender' AS column_name, s.gender::VARCHAR AS stored_value, f.gender::VARCHAR AS feed_value
FROM patient_current s JOIN latest f USING (id) WHERE s.gender IS DISTINCT FROM f.gender
UNION ALL
SELECT 'patient_current' AS table_name, s.id, 'insurance_number' AS column_name, s.insurance_number::VARCHAR AS stored_value, f.insurance_number::VARCHAR AS feed_value
FROM patient_current s JOIN latest f USING (id) WHERE s.insurance_number IS DISTINCT FROM f.insurance_number
UNION ALL
SELECT 'patient_history' AS table_name, s.id, 'patient_id' AS column_name, s.patient_id::VARCHAR AS stored_value, f.patient_id::VARCHAR AS feed_value
FROM patient_history s JOIN versions f USING (id) WHERE s.patient_id IS DISTINCT FROM f.patient_id
UNION ALL
SELECT 'patient_history' AS table_name, s.id, 'full_name' AS column_name, s.full_name::VARCHAR AS stored_value, f.full_name::VARCHAR AS feed_value
FROM patient_history s JOIN versions f USING (id) WHERE s.full_name IS DISTINCT FROM f.full_name
UNION ALL
SELECT 'patient_history' AS table_name, s.id, 'address' AS column_name, s.address::VARCHAR AS stored_value, f.address::VARCHAR AS feed_value
FROM patient_history s JOIN versions f USING (id) WHERE s.address IS DISTINCT FROM f.address
UNION ALL
SELECT 'patient_history' AS table_name, s.id, 'telecom' AS column_name, s.telecom::VARCHAR AS stored_value, f.telecom::VARCHAR AS feed_value
FROM patient_history s JOIN versions f USING (id) WHERE s.telecom IS DISTINCT FROM f.telecom
UNION ALL
SELECT 'patient_history' AS table_name, s.id, 'marital_status' AS column_name, s.marital_status::VARCHAR AS stored_value, f.marital_status::VARCHAR AS feed_value
FROM patient_history s JOIN versions f USING (id) WHERE s.marital_status IS DISTINCT FROM f.marital_status
UNION ALL
SELECT 'patient_history' AS table_name, s.id, 'nationality' AS column_name, s.nationality::VARCHAR AS stored_value, f.nationality::VARCHAR AS feed_value
FROM patient_history s JOIN versions f USING (id) WHERE s.nationality IS DISTINCT FROM f.nationality
UNION ALL
SELECT 'patient_history' AS table_name, s.id, 'valid_from' AS column_name, s.valid_from::VARCHAR AS stored_value, f.valid_from::VARCHAR AS feed_value
FROM patient_history s JOIN versions f USING (id) WHERE s.valid_from IS DISTINCT FROM f.valid_from
