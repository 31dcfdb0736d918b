SELECT 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE first_name IS NOT NULL AND nullif(trim(first_name, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(first_name, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(first_name, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(first_name, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE last_name IS NOT NULL AND nullif(trim(last_name, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(last_name, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(last_name, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(last_name, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE birth_date IS NOT NULL AND nullif(trim(birth_date, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(birth_date, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(birth_date, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(birth_date, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE gender IS NOT NULL AND nullif(trim(gender, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(gender, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(gender, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(gender, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE address IS NOT NULL AND nullif(trim(address, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(address, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(address, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(address, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE city IS NOT NULL AND nullif(trim(city, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(city, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(city, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(city, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE state IS NOT NULL AND nullif(trim(state, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(state, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(state, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(state, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'zip_code' AS column_name, count(*) FILTER (WHERE zip_code IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE zip_code IS NOT NULL AND nullif(trim(zip_code, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(zip_code, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(zip_code, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(zip_code, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE phone_number IS NOT NULL AND nullif(trim(phone_number, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(phone_number, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(phone_number, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(phone_number, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE email IS NOT NULL AND nullif(trim(email, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(email, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(email, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(email, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'emergency_contact_name' AS column_name, count(*) FILTER (WHERE emergency_contact_name IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE emergency_contact_name IS NOT NULL AND nullif(trim(emergency_contact_name, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(emergency_contact_name, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(emergency_contact_name, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(emergency_contact_name, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'emergency_contact_phone' AS column_name, count(*) FILTER (WHERE emergency_contact_phone IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE emergency_contact_phone IS NOT NULL AND nullif(trim(emergency_contact_phone, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(emergency_contact_phone, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(emergency_contact_phone, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(emergency_contact_phone, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'blood_type' AS column_name, count(*) FILTER (WHERE blood_type IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE blood_type IS NOT NULL AND nullif(trim(blood_type, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(blood_type, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(blood_type, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(blood_type, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'insurance_provider' AS column_name, count(*) FILTER (WHERE insurance_provider IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE insurance_provider IS NOT NULL AND nullif(trim(insurance_provider, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(insurance_provider, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(insurance_provider, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(insurance_provider, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'insurance_number' AS column_name, count(*) FILTER (WHERE insurance_number IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE insurance_number IS NOT NULL AND nullif(trim(insurance_number, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(insurance_number, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(insurance_number, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(insurance_number, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'marital_status' AS column_name, count(*) FILTER (WHERE marital_status IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE marital_status IS NOT NULL AND nullif(trim(marital_status, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(marital_status, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(marital_status, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(marital_status, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'preferred_language' AS column_name, count(*) FILTER (WHERE preferred_language IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE preferred_language IS NOT NULL AND nullif(trim(preferred_language, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(preferred_language, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(preferred_language, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(preferred_language, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'nationality' AS column_name, count(*) FILTER (WHERE nationality IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE nationality IS NOT NULL AND nullif(trim(nationality, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(nationality, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(nationality, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(nationality, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'allergies' AS column_name, count(*) FILTER (WHERE allergies IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE allergies IS NOT NULL AND nullif(trim(allergies, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(allergies, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(allergies, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(allergies, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
UNION ALL
SELECT 'last_visit_date' AS column_name, count(*) FILTER (WHERE last_visit_date IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE last_visit_date IS NOT NULL AND nullif(trim(last_visit_date, {{WS}}), '') IS NULL)::BIGINT AS blanks,
  count(DISTINCT nullif(trim(last_visit_date, {{WS}}), ''))::BIGINT AS distinct_values,
  min(length(nullif(trim(last_visit_date, {{WS}}), '')))::INTEGER AS min_length,
  max(length(nullif(trim(last_visit_date, {{WS}}), '')))::INTEGER AS max_length FROM visit_feed
