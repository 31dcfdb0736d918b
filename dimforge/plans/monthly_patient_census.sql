WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH)) AS month
    FROM patient_history
), states AS (
    SELECT last_day(month) AS month_end, patient_id, nationality, marital_status,
           row_number() OVER (PARTITION BY month, patient_id ORDER BY valid_from DESC, id) AS place
    FROM months JOIN patient_history ON valid_from <= last_day(month) AND (valid_to IS NULL OR last_day(month) < valid_to)
)
SELECT month_end, nationality, marital_status, count(*) AS patients FROM states WHERE place = 1 GROUP BY ALL
