cleaned AS (
  SELECT feed_row, feed_file, received_at,
    {{CLEANED_COLUMNS}}
  FROM visit_feed
),
checked AS (
  SELECT *,
    coalesce(regexp_full_match(email, '{{EMAIL}}'), false) AS email_ok,
    CASE WHEN regexp_full_match(birth_date, '{{DATE}}') AND substr(birth_date, 1, 4) <> '0000'
         THEN try_cast(birth_date AS DATE) END AS birth_day,
    CASE WHEN regexp_full_match(last_visit_date, '{{DATE}}') AND substr(last_visit_date, 1, 4) <> '0000'
         THEN try_cast(last_visit_date AS DATE) END AS visit_date,
    nullif(concat_ws(',',
      CASE WHEN NOT coalesce(regexp_full_match(email, '{{EMAIL}}'), false) THEN 'invalid_email' END,
      CASE WHEN NOT (coalesce(regexp_full_match(birth_date, '{{DATE}}'), false)
                     AND substr(birth_date, 1, 4) <> '0000'
                     AND try_cast(birth_date AS DATE) IS NOT NULL) THEN 'missing_birth_date' END,
      CASE WHEN address IS NULL THEN 'missing_address' END), '') AS reject_reason
  FROM cleaned
),
accepted AS (
  SELECT * FROM checked WHERE reject_reason IS NULL
),
mart_rows AS (
  SELECT insurance_number, visit_date, feed_row,
    concat_ws(' ', first_name, last_name) AS full_name,
    birth_day AS birth_date, gender, address,
    json_object('phone', phone_number, 'email', email)::VARCHAR AS telecom,
    marital_status, substring(nationality, 1, 20) AS nationality
  FROM accepted
)
