WITH {{FEED_CHECKS}},
src AS (
  SELECT md5(insurance_number) AS id, full_name, birth_date, gender, address, telecom,
    marital_status, insurance_number, nationality
  FROM (SELECT *, row_number() OVER (PARTITION BY insurance_number
                               ORDER BY visit_date DESC NULLS LAST, feed_row DESC) AS rn
        FROM mart_rows) WHERE rn = 1
)
SELECT t.id,
  nullif(concat_ws(',', CASE WHEN t.full_name IS DISTINCT FROM s.full_name THEN 'full_name' END, CASE WHEN t.address IS DISTINCT FROM s.address THEN 'address' END, CASE WHEN t.telecom IS DISTINCT FROM s.telecom THEN 'telecom' END, CASE WHEN t.marital_status IS DISTINCT FROM s.marital_status THEN 'marital_status' END, CASE WHEN t.nationality IS DISTINCT FROM s.nationality THEN 'nationality' END), '') AS changed_columns,
  (t.full_name IS DISTINCT FROM s.full_name OR t.address IS DISTINCT FROM s.address OR t.telecom IS DISTINCT FROM s.telecom OR t.marital_status IS DISTINCT FROM s.marital_status OR t.nationality IS DISTINCT FROM s.nationality) AS changed
FROM patient_current t JOIN src s ON t.id = s.id
