WITH opens AS (
  SELECT patient_id, count(*) FILTER (WHERE valid_to IS NULL) AS open_n, count(*) AS n
  FROM patient_history WHERE patient_id IS NOT NULL GROUP BY patient_id
),
one_open AS (
  SELECT h.* FROM patient_history h JOIN opens USING (patient_id)
  WHERE h.valid_to IS NULL AND opens.open_n = 1
)
SELECT c.id,
  CASE WHEN p.patient_id IS NULL THEN 'no_history'
       WHEN p.open_n = 0 THEN 'no_open'
       WHEN p.open_n >= 2 THEN 'several_open'
       ELSE 'differs' END AS status
FROM patient_current c
LEFT JOIN opens p ON p.patient_id = c.id
LEFT JOIN one_open o ON o.patient_id = c.id
WHERE p.patient_id IS NULL OR p.open_n <> 1 OR (c.full_name IS DISTINCT FROM o.full_name OR c.address IS DISTINCT FROM o.address OR c.telecom IS DISTINCT FROM o.telecom OR c.marital_status IS DISTINCT FROM o.marital_status OR c.nationality IS DISTINCT FROM o.nationality)
UNION ALL
SELECT patient_id, 'orphan' FROM opens WHERE patient_id NOT IN (SELECT id FROM patient_current)
