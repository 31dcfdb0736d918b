WITH {{FEED_CHECKS}}
SELECT feed_file, max(received_at) AS received_at, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS accepted,
  count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
  min(feed_row) AS first_feed_row, max(feed_row) AS last_feed_row,
  min(visit_date) FILTER (WHERE reject_reason IS NULL) AS min_visit_date,
  max(visit_date) FILTER (WHERE reject_reason IS NULL) AS max_visit_date
FROM checked GROUP BY feed_file
