WITH {{FEED_CHECKS}}
SELECT min(feed_row) AS first_feed_row, max(feed_row) AS last_feed_row, count(*)::BIGINT AS copies,
  count(DISTINCT feed_file)::BIGINT AS files, insurance_number, last_visit_date
FROM cleaned
GROUP BY first_name, last_name, birth_date, gender, address, city, state, zip_code, phone_number, email, emergency_contact_name, emergency_contact_phone, blood_type, insurance_provider, insurance_number, marital_status, preferred_language, nationality, allergies, last_visit_date
HAVING count(*) > 1
