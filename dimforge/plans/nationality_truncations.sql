WITH {{FEED_CHECKS}}
SELECT nationality, substring(nationality, 1, 20) AS truncated, count(*)::BIGINT AS rows
FROM accepted WHERE length(nationality) > 20 GROUP BY nationality
