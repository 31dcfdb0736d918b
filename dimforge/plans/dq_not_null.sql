SELECT 'feed_row' AS column_name, count(*) FILTER (WHERE feed_row IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'feed_file' AS column_name, count(*) FILTER (WHERE feed_file IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'zip_code' AS column_name, count(*) FILTER (WHERE zip_code IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'emergency_contact_name' AS column_name, count(*) FILTER (WHERE emergency_contact_name IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'emergency_contact_phone' AS column_name, count(*) FILTER (WHERE emergency_contact_phone IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'blood_type' AS column_name, count(*) FILTER (WHERE blood_type IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'insurance_provider' AS column_name, count(*) FILTER (WHERE insurance_provider IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'insurance_number' AS column_name, count(*) FILTER (WHERE insurance_number IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'marital_status' AS column_name, count(*) FILTER (WHERE marital_status IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'preferred_language' AS column_name, count(*) FILTER (WHERE preferred_language IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'nationality' AS column_name, count(*) FILTER (WHERE nationality IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'allergies' AS column_name, count(*) FILTER (WHERE allergies IS NULL)::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'last_visit_date' AS column_name, count(*) FILTER (WHERE last_visit_date IS NULL)::BIGINT AS violations FROM visit_feed
