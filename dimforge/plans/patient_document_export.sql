WITH contact AS (
  SELECT *,
    CASE WHEN json_valid(telecom) AND json_type(telecom) = 'OBJECT' AND json_type(telecom, '$.phone') = 'VARCHAR'
         THEN nullif(telecom ->> '$.phone', '') END AS phone,
    CASE WHEN json_valid(telecom) AND json_type(telecom) = 'OBJECT' AND json_type(telecom, '$.email') = 'VARCHAR'
         THEN nullif(telecom ->> '$.email', '') END AS email
  FROM patient_current
)
SELECT id, '{' || concat_ws(',', '"resourceType":"Patient"',
  '"id":' || to_json(nullif(id, '')),
  '"identifier":[{"value":' || to_json(nullif(insurance_number, '')) || '}]',
  '"name":[{"text":' || to_json(nullif(full_name, '')) || '}]',
  '"telecom":[' || nullif(concat_ws(',', '{"system":"phone","value":' || to_json(phone) || '}',
                                         '{"system":"email","value":' || to_json(email) || '}'), '') || ']',
  '"gender":"' || CASE WHEN lower(gender) IN ('male', 'female', 'other', 'unknown') THEN lower(gender)
                       WHEN gender <> '' THEN 'unknown' END || '"',
  '"birthDate":"' || strftime(birth_date, '%Y-%m-%d') || '"',
  '"address":[{"text":' || to_json(nullif(address, '')) || '}]',
  '"maritalStatus":{"text":' || to_json(nullif(marital_status, '')) || '}') || '}' AS resource
FROM contact
