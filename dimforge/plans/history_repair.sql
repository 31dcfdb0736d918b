SELECT h.id, h.patient_id, h.full_name, h.address, h.telecom, h.marital_status, h.nationality,
  h.valid_from,
  CASE WHEN h.valid_from IS NULL THEN h.valid_to
       ELSE (SELECT min(n.valid_from) FROM patient_history n
             WHERE n.patient_id = h.patient_id AND n.valid_from > h.valid_from) END AS valid_to
FROM patient_history h
