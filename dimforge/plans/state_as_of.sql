SELECT id, patient_id, full_name, address, telecom, marital_status, nationality, valid_from, valid_to FROM patient_history
WHERE valid_from <= DATE '2022-06-30' AND DATE '2022-06-30' <= coalesce(valid_to, DATE '2027-01-01')
