SELECT id, patient_id FROM patient_history WHERE valid_from IS NULL
