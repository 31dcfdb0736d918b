WITH {{FEED_CHECKS}},
-- Every visit once in the state before the recall, and once more after it unless its delivery is recalled.
visits AS (
  SELECT m.*, unnest(CASE WHEN v.received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND v.received_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
                          THEN ['before'] ELSE ['before', 'after'] END) AS state
  FROM mart_rows m JOIN visit_feed v USING (feed_row) WHERE m.insurance_number IS NOT NULL
),
latest AS (
  SELECT md5(insurance_number) AS id, * FROM visits
  QUALIFY row_number() OVER (PARTITION BY state, insurance_number ORDER BY visit_date DESC NULLS LAST, feed_row DESC) = 1
),
days AS (
  SELECT * FROM visits WHERE visit_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state, insurance_number, visit_date ORDER BY feed_row DESC) = 1
),
versions AS (
  SELECT *, md5(insurance_number || strftime(visit_date, '%Y-%m-%d')) AS id, md5(insurance_number) AS patient_id, visit_date AS valid_from,
    lead(visit_date) OVER (PARTITION BY state, insurance_number ORDER BY visit_date) AS valid_to
  FROM days
)
SELECT 'patient_current' AS table_name, b.id, CASE WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN a.id IS NOT NULL THEN nullif(concat_ws(',',
    CASE WHEN b.full_name IS DISTINCT FROM a.full_name THEN 'full_name' END,
    CASE WHEN b.birth_date IS DISTINCT FROM a.birth_date THEN 'birth_date' END,
    CASE WHEN b.gender IS DISTINCT FROM a.gender THEN 'gender' END,
    CASE WHEN b.address IS DISTINCT FROM a.address THEN 'address' END,
    CASE WHEN b.telecom IS DISTINCT FROM a.telecom THEN 'telecom' END,
    CASE WHEN b.marital_status IS DISTINCT FROM a.marital_status THEN 'marital_status' END,
    CASE WHEN b.insurance_number IS DISTINCT FROM a.insurance_number THEN 'insurance_number' END,
    CASE WHEN b.nationality IS DISTINCT FROM a.nationality THEN 'nationality' END), '') END AS changed_columns
FROM (FROM latest WHERE state = 'before') b LEFT JOIN (FROM latest WHERE state = 'after') a ON a.id = b.id
WHERE a.id IS NULL OR changed_columns IS NOT NULL
UNION ALL
SELECT 'patient_history' AS table_name, b.id, CASE WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN a.id IS NOT NULL THEN nullif(concat_ws(',',
    CASE WHEN b.patient_id IS DISTINCT FROM a.patient_id THEN 'patient_id' END,
    CASE WHEN b.full_name IS DISTINCT FROM a.full_name THEN 'full_name' END,
    CASE WHEN b.address IS DISTINCT FROM a.address THEN 'address' END,
    CASE WHEN b.telecom IS DISTINCT FROM a.telecom THEN 'telecom' END,
    CASE WHEN b.marital_status IS DISTINCT FROM a.marital_status THEN 'marital_status' END,
    CASE WHEN b.nationality IS DISTINCT FROM a.nationality THEN 'nationality' END,
    CASE WHEN b.valid_from IS DISTINCT FROM a.valid_from THEN 'valid_from' END,
    CASE WHEN b.valid_to IS DISTINCT FROM a.valid_to THEN 'valid_to' END), '') END AS changed_columns
FROM (FROM versions WHERE state = 'before') b LEFT JOIN (FROM versions WHERE state = 'after') a ON a.id = b.id
WHERE a.id IS NULL OR changed_columns IS NOT NULL
