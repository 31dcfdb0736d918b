SELECT h.id, h.patient_id FROM patient_history h
WHERE h.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_current c WHERE c.id = h.patient_id)
