SELECT id, patient_id, full_name, address, telecom, marital_status, nationality, valid_from, valid_to FROM patient_history WHERE patient_id = md5('SELFPAY-0000000000') ORDER BY valid_from, id
