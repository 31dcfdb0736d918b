WITH {{FEED_CHECKS}}
SELECT feed_row, insurance_number, visit_date,
  CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date,
  (CAST(received_at AT TIME ZONE 'UTC' AS DATE) - visit_date)::INTEGER AS days_late
FROM accepted
WHERE visit_date IS NOT NULL AND CAST(received_at AT TIME ZONE 'UTC' AS DATE) - visit_date > 30
