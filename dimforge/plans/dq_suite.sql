WITH counted AS (
  SELECT 'visit_feed' AS asset, 'feed_row' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE feed_row IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'feed_row', 'unique', NULL, (SELECT count(*) FROM (SELECT feed_row FROM visit_feed WHERE feed_row IS NOT NULL GROUP BY feed_row HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'feed_row', 'valid_email', NULL, count(*) FILTER (WHERE feed_row IS NOT NULL AND NOT regexp_full_match(CAST(feed_row AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'feed_row', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE feed_row IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(feed_row AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'feed_row' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'feed_file' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE feed_file IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'feed_file', 'unique', NULL, (SELECT count(*) FROM (SELECT feed_file FROM visit_feed WHERE feed_file IS NOT NULL GROUP BY feed_file HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'feed_file', 'valid_email', NULL, count(*) FILTER (WHERE feed_file IS NOT NULL AND NOT regexp_full_match(CAST(feed_file AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'feed_file', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE feed_file IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(feed_file AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'feed_file' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'received_at' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE received_at IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'received_at', 'unique', NULL, (SELECT count(*) FROM (SELECT received_at FROM visit_feed WHERE received_at IS NOT NULL GROUP BY received_at HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'received_at', 'valid_email', NULL, count(*) FILTER (WHERE received_at IS NOT NULL AND NOT regexp_full_match(CAST(received_at AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'received_at', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE received_at IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(received_at AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'received_at' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'first_name' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE first_name IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'first_name', 'unique', NULL, (SELECT count(*) FROM (SELECT first_name FROM visit_feed WHERE first_name IS NOT NULL GROUP BY first_name HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'first_name', 'valid_email', NULL, count(*) FILTER (WHERE first_name IS NOT NULL AND NOT regexp_full_match(CAST(first_name AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'first_name', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE first_name IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(first_name AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'first_name' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'last_name' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE last_name IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'last_name', 'unique', NULL, (SELECT count(*) FROM (SELECT last_name FROM visit_feed WHERE last_name IS NOT NULL GROUP BY last_name HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'last_name', 'valid_email', NULL, count(*) FILTER (WHERE last_name IS NOT NULL AND NOT regexp_full_match(CAST(last_name AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'last_name', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE last_name IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(last_name AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'last_name' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'birth_date' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE birth_date IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'birth_date', 'unique', NULL, (SELECT count(*) FROM (SELECT birth_date FROM visit_feed WHERE birth_date IS NOT NULL GROUP BY birth_date HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'birth_date', 'valid_email', NULL, count(*) FILTER (WHERE birth_date IS NOT NULL AND NOT regexp_full_match(CAST(birth_date AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'birth_date', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE birth_date IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(birth_date AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'birth_date' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'gender' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE gender IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'gender', 'unique', NULL, (SELECT count(*) FROM (SELECT gender FROM visit_feed WHERE gender IS NOT NULL GROUP BY gender HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'gender', 'valid_email', NULL, count(*) FILTER (WHERE gender IS NOT NULL AND NOT regexp_full_match(CAST(gender AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'gender', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE gender IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(gender AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'gender' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'address' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE address IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'address', 'unique', NULL, (SELECT count(*) FROM (SELECT address FROM visit_feed WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'address', 'valid_email', NULL, count(*) FILTER (WHERE address IS NOT NULL AND NOT regexp_full_match(CAST(address AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'address', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE address IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(address AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'address' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'city' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE city IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'city', 'unique', NULL, (SELECT count(*) FROM (SELECT city FROM visit_feed WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'city', 'valid_email', NULL, count(*) FILTER (WHERE city IS NOT NULL AND NOT regexp_full_match(CAST(city AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'city', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE city IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(city AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'city' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'state' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE state IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'state', 'unique', NULL, (SELECT count(*) FROM (SELECT state FROM visit_feed WHERE state IS NOT NULL GROUP BY state HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'state', 'valid_email', NULL, count(*) FILTER (WHERE state IS NOT NULL AND NOT regexp_full_match(CAST(state AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'state', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE state IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(state AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'state' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'zip_code' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE zip_code IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'zip_code', 'unique', NULL, (SELECT count(*) FROM (SELECT zip_code FROM visit_feed WHERE zip_code IS NOT NULL GROUP BY zip_code HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'zip_code', 'valid_email', NULL, count(*) FILTER (WHERE zip_code IS NOT NULL AND NOT regexp_full_match(CAST(zip_code AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'zip_code', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE zip_code IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(zip_code AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'zip_code' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'phone_number' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE phone_number IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'phone_number', 'unique', NULL, (SELECT count(*) FROM (SELECT phone_number FROM visit_feed WHERE phone_number IS NOT NULL GROUP BY phone_number HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'phone_number', 'valid_email', NULL, count(*) FILTER (WHERE phone_number IS NOT NULL AND NOT regexp_full_match(CAST(phone_number AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'phone_number', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE phone_number IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(phone_number AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'phone_number' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'email' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE email IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'email', 'unique', NULL, (SELECT count(*) FROM (SELECT email FROM visit_feed WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'email', 'valid_email', NULL, count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(CAST(email AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'email', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE email IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(email AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'email' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'emergency_contact_name' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE emergency_contact_name IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'emergency_contact_name', 'unique', NULL, (SELECT count(*) FROM (SELECT emergency_contact_name FROM visit_feed WHERE emergency_contact_name IS NOT NULL GROUP BY emergency_contact_name HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'emergency_contact_name', 'valid_email', NULL, count(*) FILTER (WHERE emergency_contact_name IS NOT NULL AND NOT regexp_full_match(CAST(emergency_contact_name AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'emergency_contact_name', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE emergency_contact_name IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(emergency_contact_name AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'emergency_contact_name' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'emergency_contact_phone' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE emergency_contact_phone IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'emergency_contact_phone', 'unique', NULL, (SELECT count(*) FROM (SELECT emergency_contact_phone FROM visit_feed WHERE emergency_contact_phone IS NOT NULL GROUP BY emergency_contact_phone HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'emergency_contact_phone', 'valid_email', NULL, count(*) FILTER (WHERE emergency_contact_phone IS NOT NULL AND NOT regexp_full_match(CAST(emergency_contact_phone AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'emergency_contact_phone', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE emergency_contact_phone IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(emergency_contact_phone AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'emergency_contact_phone' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'blood_type' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE blood_type IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'blood_type', 'unique', NULL, (SELECT count(*) FROM (SELECT blood_type FROM visit_feed WHERE blood_type IS NOT NULL GROUP BY blood_type HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'blood_type', 'valid_email', NULL, count(*) FILTER (WHERE blood_type IS NOT NULL AND NOT regexp_full_match(CAST(blood_type AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'blood_type', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE blood_type IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(blood_type AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'blood_type' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'insurance_provider' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE insurance_provider IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'insurance_provider', 'unique', NULL, (SELECT count(*) FROM (SELECT insurance_provider FROM visit_feed WHERE insurance_provider IS NOT NULL GROUP BY insurance_provider HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'insurance_provider', 'valid_email', NULL, count(*) FILTER (WHERE insurance_provider IS NOT NULL AND NOT regexp_full_match(CAST(insurance_provider AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'insurance_provider', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE insurance_provider IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(insurance_provider AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'insurance_provider' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'insurance_number' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE insurance_number IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'insurance_number', 'unique', NULL, (SELECT count(*) FROM (SELECT insurance_number FROM visit_feed WHERE insurance_number IS NOT NULL GROUP BY insurance_number HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'insurance_number', 'valid_email', NULL, count(*) FILTER (WHERE insurance_number IS NOT NULL AND NOT regexp_full_match(CAST(insurance_number AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'insurance_number', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE insurance_number IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(insurance_number AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'insurance_number' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'marital_status' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE marital_status IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'marital_status', 'unique', NULL, (SELECT count(*) FROM (SELECT marital_status FROM visit_feed WHERE marital_status IS NOT NULL GROUP BY marital_status HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'marital_status', 'valid_email', NULL, count(*) FILTER (WHERE marital_status IS NOT NULL AND NOT regexp_full_match(CAST(marital_status AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'marital_status', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE marital_status IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(marital_status AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'marital_status' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'preferred_language' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE preferred_language IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'preferred_language', 'unique', NULL, (SELECT count(*) FROM (SELECT preferred_language FROM visit_feed WHERE preferred_language IS NOT NULL GROUP BY preferred_language HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'preferred_language', 'valid_email', NULL, count(*) FILTER (WHERE preferred_language IS NOT NULL AND NOT regexp_full_match(CAST(preferred_language AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'preferred_language', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE preferred_language IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(preferred_language AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'preferred_language' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'nationality' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE nationality IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'nationality', 'unique', NULL, (SELECT count(*) FROM (SELECT nationality FROM visit_feed WHERE nationality IS NOT NULL GROUP BY nationality HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'nationality', 'valid_email', NULL, count(*) FILTER (WHERE nationality IS NOT NULL AND NOT regexp_full_match(CAST(nationality AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'nationality', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE nationality IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(nationality AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'nationality' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'allergies' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE allergies IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'allergies', 'unique', NULL, (SELECT count(*) FROM (SELECT allergies FROM visit_feed WHERE allergies IS NOT NULL GROUP BY allergies HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'allergies', 'valid_email', NULL, count(*) FILTER (WHERE allergies IS NOT NULL AND NOT regexp_full_match(CAST(allergies AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'allergies', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE allergies IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(allergies AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'allergies' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'visit_feed' AS asset, 'last_visit_date' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE last_visit_date IS NULL) AS violations FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'last_visit_date', 'unique', NULL, (SELECT count(*) FROM (SELECT last_visit_date FROM visit_feed WHERE last_visit_date IS NOT NULL GROUP BY last_visit_date HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'visit_feed', 'last_visit_date', 'valid_email', NULL, count(*) FILTER (WHERE last_visit_date IS NOT NULL AND NOT regexp_full_match(CAST(last_visit_date AS VARCHAR), '{{EMAIL}}')) FROM visit_feed
  UNION ALL
  SELECT 'visit_feed', 'last_visit_date', 'accepted_values', q.accepted_values, (SELECT count(*) FROM visit_feed WHERE last_visit_date IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(last_visit_date AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'visit_feed' AND q.column_name = 'last_visit_date' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'id' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE id IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'id', 'unique', NULL, (SELECT count(*) FROM (SELECT id FROM patient_current WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'id', 'valid_email', NULL, count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(CAST(id AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'id', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE id IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(id AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'id' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'full_name' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'full_name', 'unique', NULL, (SELECT count(*) FROM (SELECT full_name FROM patient_current WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'full_name', 'valid_email', NULL, count(*) FILTER (WHERE full_name IS NOT NULL AND NOT regexp_full_match(CAST(full_name AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'full_name', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE full_name IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(full_name AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'full_name' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'birth_date' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE birth_date IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'birth_date', 'unique', NULL, (SELECT count(*) FROM (SELECT birth_date FROM patient_current WHERE birth_date IS NOT NULL GROUP BY birth_date HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'birth_date', 'valid_email', NULL, count(*) FILTER (WHERE birth_date IS NOT NULL AND NOT regexp_full_match(CAST(birth_date AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'birth_date', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE birth_date IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(birth_date AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'birth_date' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'gender' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE gender IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'gender', 'unique', NULL, (SELECT count(*) FROM (SELECT gender FROM patient_current WHERE gender IS NOT NULL GROUP BY gender HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'gender', 'valid_email', NULL, count(*) FILTER (WHERE gender IS NOT NULL AND NOT regexp_full_match(CAST(gender AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'gender', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE gender IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(gender AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'gender' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'address' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE address IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'address', 'unique', NULL, (SELECT count(*) FROM (SELECT address FROM patient_current WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'address', 'valid_email', NULL, count(*) FILTER (WHERE address IS NOT NULL AND NOT regexp_full_match(CAST(address AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'address', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE address IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(address AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'address' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'telecom' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE telecom IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'telecom', 'unique', NULL, (SELECT count(*) FROM (SELECT telecom FROM patient_current WHERE telecom IS NOT NULL GROUP BY telecom HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'telecom', 'valid_email', NULL, count(*) FILTER (WHERE telecom IS NOT NULL AND NOT regexp_full_match(CAST(telecom AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'telecom', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE telecom IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(telecom AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'telecom' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'marital_status' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE marital_status IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'marital_status', 'unique', NULL, (SELECT count(*) FROM (SELECT marital_status FROM patient_current WHERE marital_status IS NOT NULL GROUP BY marital_status HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'marital_status', 'valid_email', NULL, count(*) FILTER (WHERE marital_status IS NOT NULL AND NOT regexp_full_match(CAST(marital_status AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'marital_status', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE marital_status IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(marital_status AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'marital_status' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'insurance_number' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE insurance_number IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'insurance_number', 'unique', NULL, (SELECT count(*) FROM (SELECT insurance_number FROM patient_current WHERE insurance_number IS NOT NULL GROUP BY insurance_number HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'insurance_number', 'valid_email', NULL, count(*) FILTER (WHERE insurance_number IS NOT NULL AND NOT regexp_full_match(CAST(insurance_number AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'insurance_number', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE insurance_number IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(insurance_number AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'insurance_number' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_current' AS asset, 'nationality' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE nationality IS NULL) AS violations FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'nationality', 'unique', NULL, (SELECT count(*) FROM (SELECT nationality FROM patient_current WHERE nationality IS NOT NULL GROUP BY nationality HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_current', 'nationality', 'valid_email', NULL, count(*) FILTER (WHERE nationality IS NOT NULL AND NOT regexp_full_match(CAST(nationality AS VARCHAR), '{{EMAIL}}')) FROM patient_current
  UNION ALL
  SELECT 'patient_current', 'nationality', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_current WHERE nationality IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(nationality AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_current' AND q.column_name = 'nationality' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'id' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE id IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'id', 'unique', NULL, (SELECT count(*) FROM (SELECT id FROM patient_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'id', 'valid_email', NULL, count(*) FILTER (WHERE id IS NOT NULL AND NOT regexp_full_match(CAST(id AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'id', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE id IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(id AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'id' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'patient_id' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'patient_id', 'unique', NULL, (SELECT count(*) FROM (SELECT patient_id FROM patient_history WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'patient_id', 'valid_email', NULL, count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT regexp_full_match(CAST(patient_id AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'patient_id', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE patient_id IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(patient_id AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'patient_id' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'full_name' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'full_name', 'unique', NULL, (SELECT count(*) FROM (SELECT full_name FROM patient_history WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'full_name', 'valid_email', NULL, count(*) FILTER (WHERE full_name IS NOT NULL AND NOT regexp_full_match(CAST(full_name AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'full_name', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE full_name IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(full_name AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'full_name' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'address' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE address IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'address', 'unique', NULL, (SELECT count(*) FROM (SELECT address FROM patient_history WHERE address IS NOT NULL GROUP BY address HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'address', 'valid_email', NULL, count(*) FILTER (WHERE address IS NOT NULL AND NOT regexp_full_match(CAST(address AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'address', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE address IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(address AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'address' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'telecom' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE telecom IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'telecom', 'unique', NULL, (SELECT count(*) FROM (SELECT telecom FROM patient_history WHERE telecom IS NOT NULL GROUP BY telecom HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'telecom', 'valid_email', NULL, count(*) FILTER (WHERE telecom IS NOT NULL AND NOT regexp_full_match(CAST(telecom AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'telecom', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE telecom IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(telecom AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'telecom' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'marital_status' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE marital_status IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'marital_status', 'unique', NULL, (SELECT count(*) FROM (SELECT marital_status FROM patient_history WHERE marital_status IS NOT NULL GROUP BY marital_status HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'marital_status', 'valid_email', NULL, count(*) FILTER (WHERE marital_status IS NOT NULL AND NOT regexp_full_match(CAST(marital_status AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'marital_status', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE marital_status IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(marital_status AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'marital_status' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'nationality' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE nationality IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'nationality', 'unique', NULL, (SELECT count(*) FROM (SELECT nationality FROM patient_history WHERE nationality IS NOT NULL GROUP BY nationality HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'nationality', 'valid_email', NULL, count(*) FILTER (WHERE nationality IS NOT NULL AND NOT regexp_full_match(CAST(nationality AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'nationality', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE nationality IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(nationality AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'nationality' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'valid_from' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE valid_from IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'valid_from', 'unique', NULL, (SELECT count(*) FROM (SELECT valid_from FROM patient_history WHERE valid_from IS NOT NULL GROUP BY valid_from HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'valid_from', 'valid_email', NULL, count(*) FILTER (WHERE valid_from IS NOT NULL AND NOT regexp_full_match(CAST(valid_from AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'valid_from', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE valid_from IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(valid_from AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'valid_from' AND q.check_name = 'accepted_values'
  UNION ALL
  SELECT 'patient_history' AS asset, 'valid_to' AS column_name, 'not_null' AS check_name, NULL::VARCHAR[] AS vals, count(*) FILTER (WHERE valid_to IS NULL) AS violations FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'valid_to', 'unique', NULL, (SELECT count(*) FROM (SELECT valid_to FROM patient_history WHERE valid_to IS NOT NULL GROUP BY valid_to HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'patient_history', 'valid_to', 'valid_email', NULL, count(*) FILTER (WHERE valid_to IS NOT NULL AND NOT regexp_full_match(CAST(valid_to AS VARCHAR), '{{EMAIL}}')) FROM patient_history
  UNION ALL
  SELECT 'patient_history', 'valid_to', 'accepted_values', q.accepted_values, (SELECT count(*) FROM patient_history WHERE valid_to IS NOT NULL AND NOT list_contains(q.accepted_values, CAST(valid_to AS VARCHAR))) FROM quality_checks q WHERE q.asset = 'patient_history' AND q.column_name = 'valid_to' AND q.check_name = 'accepted_values'
)
SELECT q.check_id, q.asset, q.column_name, q.check_name,
  CASE WHEN q.check_name IN ('not_null', 'unique', 'accepted_values', 'valid_email')
       THEN c.violations ELSE -1 END::BIGINT AS violations,
  (CASE WHEN q.check_name IN ('not_null', 'unique', 'accepted_values', 'valid_email')
       THEN c.violations ELSE -1 END) = 0 AS passed
FROM quality_checks q
LEFT JOIN counted c ON c.asset = q.asset AND c.column_name = q.column_name
  AND c.check_name = q.check_name
  AND (q.check_name <> 'accepted_values' OR c.vals = q.accepted_values)
