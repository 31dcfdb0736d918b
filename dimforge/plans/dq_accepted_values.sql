SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other'))::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'blood_type' AS column_name, count(*) FILTER (WHERE blood_type IS NOT NULL AND blood_type NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-'))::BIGINT AS violations FROM visit_feed
UNION ALL
SELECT 'marital_status' AS column_name, count(*) FILTER (WHERE marital_status IS NOT NULL AND marital_status NOT IN ('single', 'married', 'divorced', 'widowed'))::BIGINT AS violations FROM visit_feed
