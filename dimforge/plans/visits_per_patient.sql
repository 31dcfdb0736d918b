WITH {{FEED_CHECKS}},
per_key AS (
  SELECT insurance_number, count(DISTINCT visit_date) AS visits
  FROM accepted WHERE insurance_number IS NOT NULL GROUP BY insurance_number
)
SELECT visits::BIGINT AS visits, count(*)::BIGINT AS patients FROM per_key GROUP BY visits
