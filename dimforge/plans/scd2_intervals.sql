WITH {{FEED_CHECKS}},
days AS (
  SELECT insurance_number, visit_date, max(feed_row) AS feed_row, count(*) AS same_day_rows
  FROM accepted WHERE visit_date IS NOT NULL
  GROUP BY insurance_number, visit_date
)
SELECT insurance_number, visit_date AS valid_from,
  lead(visit_date) OVER (PARTITION BY insurance_number ORDER BY visit_date) AS valid_to,
  feed_row, same_day_rows::BIGINT AS same_day_rows
FROM days
