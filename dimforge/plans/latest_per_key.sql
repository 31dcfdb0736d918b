WITH {{FEED_CHECKS}},
ranked AS (
  SELECT insurance_number, feed_row, visit_date,
    row_number() OVER (PARTITION BY insurance_number
                       ORDER BY visit_date DESC NULLS LAST, feed_row DESC) AS rn,
    count(*) OVER (PARTITION BY insurance_number) AS visits
  FROM accepted
)
SELECT insurance_number, feed_row, visit_date AS last_visit_date, visits::BIGINT AS visits
FROM ranked WHERE rn = 1
