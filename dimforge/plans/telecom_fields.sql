SELECT id,
  CASE WHEN json_valid(telecom) AND json_type(telecom) = 'OBJECT' AND json_type(telecom, '$.phone') = 'VARCHAR'
       THEN telecom ->> '$.phone' END AS phone,
  CASE WHEN json_valid(telecom) AND json_type(telecom) = 'OBJECT' AND json_type(telecom, '$.email') = 'VARCHAR'
       THEN telecom ->> '$.email' END AS email
FROM patient_current
