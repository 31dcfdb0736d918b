WITH {{FEED_CHECKS}},
latest AS (
  SELECT md5(insurance_number) AS id, * EXCLUDE (visit_date, feed_row) FROM mart_rows
  QUALIFY row_number() OVER (PARTITION BY insurance_number ORDER BY visit_date DESC NULLS LAST, feed_row DESC) = 1
),
days AS (
  SELECT * FROM mart_rows WHERE visit_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY insurance_number, visit_date ORDER BY feed_row DESC) = 1
),
versions AS (
  SELECT md5(insurance_number || strftime(visit_date, '%Y-%m-%d')) AS id, md5(insurance_number) AS patient_id,
    full_name, address, telecom, marital_status, nationality, visit_date AS valid_from,
    lead(visit_date) OVER (PARTITION BY insurance_number ORDER BY visit_date) AS valid_to
  FROM days
)
SELECT 'patient_current' AS table_name, coalesce(b.id, a.id) AS id,
  CASE WHEN b.id IS NULL THEN 'inserted' WHEN a.id IS NULL THEN 'removed' ELSE 'updated' END AS change,
  CASE WHEN b.id IS NOT NULL AND a.id IS NOT NULL THEN nullif(concat_ws(',',
    CASE WHEN b.full_name IS DISTINCT FROM a.full_name THEN 'full_name' END,
    CASE WHEN b.birth_date IS DISTINCT FROM a.birth_date THEN 'birth_date' END,
    CASE WHEN b.gender IS DISTINCT FROM a.gender THEN 'gender' END,
    CASE WHEN b.address IS DISTINCT FROM a.address THEN 'address' END,
    CASE WHEN b.telecom IS DISTINCT FROM a.telecom THEN 'telecom' END,
    CASE WHEN b.marital_status IS DISTINCT FROM a.marital_status THEN 'marital_status' END,
    CASE WHEN b.insurance_number IS DISTINCT FROM a.insurance_number THEN 'insurance_number' END,
    CASE WHEN b.nationality IS DISTINCT FROM a.nationality THEN 'nationality' END), '') END AS changed_columns
FROM patient_current b FULL JOIN latest a ON a.id = b.id
WHERE b.id IS NULL OR a.id IS NULL OR changed_columns IS NOT NULL
UNION ALL
SELECT 'patient_history' AS table_name, coalesce(b.id, a.id) AS id,
  CASE WHEN b.id IS NULL THEN 'inserted' WHEN a.id IS NULL THEN 'removed' ELSE 'updated' END AS change,
  CASE WHEN b.id IS NOT NULL AND a.id IS NOT NULL THEN nullif(concat_ws(',',
    CASE WHEN b.patient_id IS DISTINCT FROM a.patient_id THEN 'patient_id' END,
    CASE WHEN b.full_name IS DISTINCT FROM a.full_name THEN 'full_name' END,
    CASE WHEN b.address IS DISTINCT FROM a.address THEN 'address' END,
    CASE WHEN b.telecom IS DISTINCT FROM a.telecom THEN 'telecom' END,
    CASE WHEN b.marital_status IS DISTINCT FROM a.marital_status THEN 'marital_status' END,
    CASE WHEN b.nationality IS DISTINCT FROM a.nationality THEN 'nationality' END,
    CASE WHEN b.valid_from IS DISTINCT FROM a.valid_from THEN 'valid_from' END,
    CASE WHEN b.valid_to IS DISTINCT FROM a.valid_to THEN 'valid_to' END), '') END AS changed_columns
FROM patient_history b FULL JOIN versions a ON a.id = b.id
WHERE b.id IS NULL OR a.id IS NULL OR changed_columns IS NOT NULL
