WITH {{FEED_CHECKS}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY insurance_number
                               ORDER BY visit_date DESC NULLS LAST, feed_row DESC) AS rn
  FROM mart_rows
)
SELECT md5(insurance_number) AS id, full_name, birth_date, gender, address, telecom,
  marital_status, insurance_number, nationality
FROM ranked WHERE rn = 1
