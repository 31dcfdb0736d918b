WITH {{FEED_CHECKS}},
src AS (
  SELECT md5(insurance_number) AS id, full_name, birth_date, gender, address, telecom,
    marital_status, insurance_number, nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY insurance_number
                               ORDER BY visit_date DESC NULLS LAST, feed_row DESC) AS rn
        FROM mart_rows) WHERE rn = 1
)
SELECT coalesce(t.id, s.id) AS id,
  CASE WHEN s.id IS NOT NULL AND (t.id IS NULL OR (t.full_name IS DISTINCT FROM s.full_name OR t.address IS DISTINCT FROM s.address OR t.telecom IS DISTINCT FROM s.telecom OR t.marital_status IS DISTINCT FROM s.marital_status OR t.nationality IS DISTINCT FROM s.nationality)) THEN s.full_name ELSE t.full_name END AS full_name,
  CASE WHEN t.id IS NOT NULL THEN t.birth_date ELSE s.birth_date END AS birth_date,
  CASE WHEN t.id IS NOT NULL THEN t.gender ELSE s.gender END AS gender,
  CASE WHEN s.id IS NOT NULL AND (t.id IS NULL OR (t.full_name IS DISTINCT FROM s.full_name OR t.address IS DISTINCT FROM s.address OR t.telecom IS DISTINCT FROM s.telecom OR t.marital_status IS DISTINCT FROM s.marital_status OR t.nationality IS DISTINCT FROM s.nationality)) THEN s.address ELSE t.address END AS address,
  CASE WHEN s.id IS NOT NULL AND (t.id IS NULL OR (t.full_name IS DISTINCT FROM s.full_name OR t.address IS DISTINCT FROM s.address OR t.telecom IS DISTINCT FROM s.telecom OR t.marital_status IS DISTINCT FROM s.marital_status OR t.nationality IS DISTINCT FROM s.nationality)) THEN s.telecom ELSE t.telecom END AS telecom,
  CASE WHEN s.id IS NOT NULL AND (t.id IS NULL OR (t.full_name IS DISTINCT FROM s.full_name OR t.address IS DISTINCT FROM s.address OR t.telecom IS DISTINCT FROM s.telecom OR t.marital_status IS DISTINCT FROM s.marital_status OR t.nationality IS DISTINCT FROM s.nationality)) THEN s.marital_status ELSE t.marital_status END AS marital_status,
  CASE WHEN t.id IS NOT NULL THEN t.insurance_number ELSE s.insurance_number END AS insurance_number,
  CASE WHEN s.id IS NOT NULL AND (t.id IS NULL OR (t.full_name IS DISTINCT FROM s.full_name OR t.address IS DISTINCT FROM s.address OR t.telecom IS DISTINCT FROM s.telecom OR t.marital_status IS DISTINCT FROM s.marital_status OR t.nationality IS DISTINCT FROM s.nationality)) THEN s.nationality ELSE t.nationality END AS nationality
FROM patient_current t FULL OUTER JOIN src s ON t.id = s.id
