WITH {{FEED_CHECKS}}
SELECT feed_row, insurance_number, md5(insurance_number) AS patient_id,
  md5(insurance_number || strftime(visit_date, '%Y-%m-%d')) AS version_id
FROM accepted
