WITH {{FEED_CHECKS}},
files AS (
  SELECT feed_file, row_number() OVER (ORDER BY min(received_at), feed_file) AS load
  FROM visit_feed GROUP BY feed_file
),
brought AS (
  SELECT patient_id, id, valid_from, 0 AS load FROM patient_history
  UNION ALL
  SELECT md5(m.insurance_number), md5(m.insurance_number || strftime(visit_date, '%Y-%m-%d')), visit_date, load
  FROM mart_rows m JOIN visit_feed f USING (feed_row) JOIN files USING (feed_file)
  WHERE m.insurance_number IS NOT NULL AND visit_date IS NOT NULL
),
versions AS (
  SELECT patient_id, valid_from, min(load) AS load, arg_min(id, load) AS id FROM brought GROUP BY patient_id, valid_from
),
-- Each late visit with the nearest visits around it that earlier loads had brought.
placed AS (
  SELECT d.patient_id, d.load, d.valid_from AS visit,
    max(o.valid_from) FILTER (o.valid_from < d.valid_from) AS valid_from,
    min(o.valid_from) FILTER (o.valid_from > d.valid_from) AS old_valid_to
  FROM versions d JOIN versions o ON o.patient_id = d.patient_id AND o.load < d.load
  GROUP BY ALL
)
SELECT feed_file, id, patient_id, valid_from, old_valid_to, min(visit) AS new_valid_to
FROM placed JOIN files USING (load) JOIN versions v USING (patient_id, valid_from)
WHERE old_valid_to IS NOT NULL
GROUP BY feed_file, id, patient_id, valid_from, old_valid_to
