WITH {{FEED_CHECKS}},
rows_of AS (
  SELECT id AS patient_id, NULL::DATE AS visit, 1 AS current_rows, 0 AS history_rows, 0 AS feed_rows FROM patient_current
  UNION ALL
  SELECT patient_id, valid_from, 0, 1, 0 FROM patient_history
  UNION ALL
  SELECT md5(insurance_number), visit_date, 0, 0, 1 FROM checked
)
SELECT patient_id, max(visit) AS last_visit, sum(current_rows)::BIGINT AS current_rows,
  sum(history_rows)::BIGINT AS history_rows, sum(feed_rows)::BIGINT AS feed_rows
FROM rows_of WHERE patient_id IS NOT NULL
GROUP BY patient_id HAVING max(visit) < DATE '2023-01-01'
