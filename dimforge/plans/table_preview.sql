SELECT id, full_name, birth_date, gender, address, telecom, marital_status, insurance_number, nationality
FROM patient_current ORDER BY id LIMIT 5
