WITH v AS (
  SELECT *, lag(full_name) OVER w AS prev_full_name, lag(address) OVER w AS prev_address, lag(telecom) OVER w AS prev_telecom, lag(marital_status) OVER w AS prev_marital_status, lag(nationality) OVER w AS prev_nationality, lag(id) OVER w AS prev_id
  FROM patient_history WHERE valid_from IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from, id)
),
s AS (
  SELECT *, sum(CASE WHEN prev_id IS NULL OR full_name IS DISTINCT FROM prev_full_name OR address IS DISTINCT FROM prev_address OR telecom IS DISTINCT FROM prev_telecom OR marital_status IS DISTINCT FROM prev_marital_status OR nationality IS DISTINCT FROM prev_nationality THEN 1 ELSE 0 END)
    OVER (PARTITION BY patient_id ORDER BY valid_from, id ROWS UNBOUNDED PRECEDING) AS run
  FROM v
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, run ORDER BY valid_from, id) AS fr,
    row_number() OVER (PARTITION BY patient_id, run ORDER BY valid_from DESC, id DESC) AS lr,
    count(*) OVER (PARTITION BY patient_id, run) AS n
  FROM s
)
SELECT f.id, f.patient_id, f.full_name, f.address, f.telecom, f.marital_status, f.nationality,
  f.valid_from, l.valid_to, f.n::BIGINT AS versions
FROM r f JOIN r l ON f.patient_id = l.patient_id AND f.run = l.run AND l.lr = 1
WHERE f.fr = 1
