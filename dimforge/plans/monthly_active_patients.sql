WITH {{FEED_CHECKS}}
SELECT strftime(visit_date, '%Y-%m') AS month, count(DISTINCT insurance_number)::BIGINT AS patients,
  count(*)::BIGINT AS visits
FROM accepted WHERE visit_date IS NOT NULL GROUP BY 1
