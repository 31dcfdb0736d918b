WITH v AS (
  SELECT *, lag(full_name) OVER w AS prev_full_name, lag(address) OVER w AS prev_address, lag(telecom) OVER w AS prev_telecom, lag(marital_status) OVER w AS prev_marital_status, lag(nationality) OVER w AS prev_nationality, lag(id) OVER w AS prev_id
  FROM patient_history WHERE valid_from IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from, id)
)
SELECT id, patient_id, valid_from,
  nullif(concat_ws(',', CASE WHEN full_name IS DISTINCT FROM prev_full_name THEN 'full_name' END, CASE WHEN address IS DISTINCT FROM prev_address THEN 'address' END, CASE WHEN telecom IS DISTINCT FROM prev_telecom THEN 'telecom' END, CASE WHEN marital_status IS DISTINCT FROM prev_marital_status THEN 'marital_status' END, CASE WHEN nationality IS DISTINCT FROM prev_nationality THEN 'nationality' END), '') AS changed_columns
FROM v WHERE prev_id IS NOT NULL
