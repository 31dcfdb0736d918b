SELECT count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '{{EMAIL}}'))::BIGINT AS violations FROM visit_feed
