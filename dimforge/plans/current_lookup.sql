SELECT id, full_name, birth_date, gender, address, telecom, marital_status, insurance_number, nationality
FROM patient_current WHERE insurance_number = 'SELFPAY-0000000000'
