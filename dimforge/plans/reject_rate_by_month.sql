WITH {{FEED_CHECKS}}
SELECT strftime(CAST(received_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month,
  count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected,
  count(*) FILTER (WHERE list_contains(string_split(reject_reason, ','), 'invalid_email'))::BIGINT AS invalid_email,
  count(*) FILTER (WHERE list_contains(string_split(reject_reason, ','), 'missing_birth_date'))::BIGINT AS missing_birth_date,
  count(*) FILTER (WHERE list_contains(string_split(reject_reason, ','), 'missing_address'))::BIGINT AS missing_address,
  (count(*) FILTER (WHERE reject_reason IS NOT NULL))::DOUBLE / count(*) AS rejected_share
FROM checked GROUP BY 1
