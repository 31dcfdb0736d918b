WITH {{FEED_CHECKS}}
SELECT visit_date,
  count(*) FILTER (WHERE (received_at AT TIME ZONE 'UTC') < CAST(visit_date + 31 AS TIMESTAMP))::BIGINT AS on_time,
  count(*) FILTER (WHERE NOT ((received_at AT TIME ZONE 'UTC') < CAST(visit_date + 31 AS TIMESTAMP)))::BIGINT AS late
FROM accepted WHERE visit_date IS NOT NULL GROUP BY visit_date
