WITH {{FEED_CHECKS}}
SELECT date_trunc('day', received_at AT TIME ZONE 'UTC') AS window_start,
  date_trunc('day', received_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS window_end,
  count(*)::BIGINT AS rows, count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected
FROM checked GROUP BY 1, 2
