SELECT id, patient_id, full_name, address, telecom, marital_status, nationality, valid_from, valid_to FROM patient_history WHERE valid_to IS NULL ORDER BY valid_from, id
