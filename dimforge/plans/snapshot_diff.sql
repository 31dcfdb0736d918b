WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY valid_from DESC, id) AS rn
    FROM patient_history WHERE valid_from <= DATE '2021-01-01' AND (valid_to IS NULL OR DATE '2021-01-01' < valid_to)) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY valid_from DESC, id) AS rn
    FROM patient_history WHERE valid_from <= DATE '2023-01-01' AND (valid_to IS NULL OR DATE '2023-01-01' < valid_to)) WHERE rn = 1),
j AS (
  SELECT coalesce(a.patient_id, b.patient_id) AS patient_id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
         WHEN nullif(concat_ws(',', CASE WHEN a.full_name IS DISTINCT FROM b.full_name THEN 'full_name' END, CASE WHEN a.address IS DISTINCT FROM b.address THEN 'address' END, CASE WHEN a.telecom IS DISTINCT FROM b.telecom THEN 'telecom' END, CASE WHEN a.marital_status IS DISTINCT FROM b.marital_status THEN 'marital_status' END, CASE WHEN a.nationality IS DISTINCT FROM b.nationality THEN 'nationality' END), '') IS NOT NULL THEN 'changed' END AS change,
    nullif(concat_ws(',', CASE WHEN a.full_name IS DISTINCT FROM b.full_name THEN 'full_name' END, CASE WHEN a.address IS DISTINCT FROM b.address THEN 'address' END, CASE WHEN a.telecom IS DISTINCT FROM b.telecom THEN 'telecom' END, CASE WHEN a.marital_status IS DISTINCT FROM b.marital_status THEN 'marital_status' END, CASE WHEN a.nationality IS DISTINCT FROM b.nationality THEN 'nationality' END), '') AS cc
  FROM a FULL OUTER JOIN b ON a.patient_id = b.patient_id
)
SELECT patient_id, change, CASE WHEN change = 'changed' THEN cc END AS changed_columns
FROM j WHERE change IS NOT NULL
