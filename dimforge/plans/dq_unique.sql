SELECT 'feed_row' AS column_name, (SELECT count(*) FROM (SELECT feed_row FROM visit_feed WHERE feed_row IS NOT NULL GROUP BY feed_row HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'feed_file' AS column_name, (SELECT count(*) FROM (SELECT feed_file FROM visit_feed WHERE feed_file IS NOT NULL GROUP BY feed_file HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'received_at' AS column_name, (SELECT count(*) FROM (SELECT received_at FROM visit_feed WHERE received_at IS NOT NULL GROUP BY received_at HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'first_name' AS column_name, (SELECT count(*) FROM (SELECT first_name FROM visit_feed WHERE first_name IS NOT NULL GROUP BY first_name HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'last_name' AS column_name, (SELECT count(*) FROM (SELECT last_name FROM visit_feed WHERE last_name IS NOT NULL GROUP BY last_name HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'birth_date' AS column_name, (SELECT count(*) FROM (SELECT birth_date FROM visit_feed WHERE birth_date IS NOT NULL GROUP BY birth_date HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'gender' AS column_name, (SELECT count(*) FROM (SELECT gender FROM visit_feed WHERE gender IS NOT NULL GROUP BY gender HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'address' AS column_name, (SELECT count(*) FROM (SELECT address FROM visit_feed WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'city' AS column_name, (SELECT count(*) FROM (SELECT city FROM visit_feed WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'state' AS column_name, (SELECT count(*) FROM (SELECT state FROM visit_feed WHERE state IS NOT NULL GROUP BY state HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'zip_code' AS column_name, (SELECT count(*) FROM (SELECT zip_code FROM visit_feed WHERE zip_code IS NOT NULL GROUP BY zip_code HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'phone_number' AS column_name, (SELECT count(*) FROM (SELECT phone_number FROM visit_feed WHERE phone_number IS NOT NULL GROUP BY phone_number HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'email' AS column_name, (SELECT count(*) FROM (SELECT email FROM visit_feed WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'emergency_contact_name' AS column_name, (SELECT count(*) FROM (SELECT emergency_contact_name FROM visit_feed WHERE emergency_contact_name IS NOT NULL GROUP BY emergency_contact_name HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'emergency_contact_phone' AS column_name, (SELECT count(*) FROM (SELECT emergency_contact_phone FROM visit_feed WHERE emergency_contact_phone IS NOT NULL GROUP BY emergency_contact_phone HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'blood_type' AS column_name, (SELECT count(*) FROM (SELECT blood_type FROM visit_feed WHERE blood_type IS NOT NULL GROUP BY blood_type HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'insurance_provider' AS column_name, (SELECT count(*) FROM (SELECT insurance_provider FROM visit_feed WHERE insurance_provider IS NOT NULL GROUP BY insurance_provider HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'insurance_number' AS column_name, (SELECT count(*) FROM (SELECT insurance_number FROM visit_feed WHERE insurance_number IS NOT NULL GROUP BY insurance_number HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'marital_status' AS column_name, (SELECT count(*) FROM (SELECT marital_status FROM visit_feed WHERE marital_status IS NOT NULL GROUP BY marital_status HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'preferred_language' AS column_name, (SELECT count(*) FROM (SELECT preferred_language FROM visit_feed WHERE preferred_language IS NOT NULL GROUP BY preferred_language HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'nationality' AS column_name, (SELECT count(*) FROM (SELECT nationality FROM visit_feed WHERE nationality IS NOT NULL GROUP BY nationality HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'allergies' AS column_name, (SELECT count(*) FROM (SELECT allergies FROM visit_feed WHERE allergies IS NOT NULL GROUP BY allergies HAVING count(*) > 1))::BIGINT AS violations
UNION ALL
SELECT 'last_visit_date' AS column_name, (SELECT count(*) FROM (SELECT last_visit_date FROM visit_feed WHERE last_visit_date IS NOT NULL GROUP BY last_visit_date HAVING count(*) > 1))::BIGINT AS violations
