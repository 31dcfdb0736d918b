WITH {{FEED_CHECKS}}
SELECT r.feed_row, r.insurance_number, r.visit_date, r.reject_reason,
  min(a.feed_row) FILTER (WHERE a.feed_row > r.feed_row) AS recovered_by,
  count(a.feed_row) = 0 AS adds_version
FROM checked r LEFT JOIN accepted a ON a.insurance_number = r.insurance_number AND a.visit_date = r.visit_date
WHERE r.reject_reason IS NOT NULL AND r.insurance_number IS NOT NULL AND r.visit_date IS NOT NULL
GROUP BY ALL
