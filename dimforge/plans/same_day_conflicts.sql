WITH {{FEED_CHECKS}}
SELECT insurance_number, visit_date, count(*)::BIGINT AS rows,
  count(DISTINCT (first_name, last_name, birth_date, gender, address, city, state, zip_code, phone_number, email, emergency_contact_name, emergency_contact_phone, blood_type, insurance_provider, insurance_number, marital_status, preferred_language, nationality, allergies, last_visit_date))::BIGINT AS distinct_contents,
  max(feed_row) AS winner_feed_row
FROM accepted WHERE visit_date IS NOT NULL
GROUP BY insurance_number, visit_date HAVING count(*) > 1
