WITH {{FEED_CHECKS}}
SELECT feed_row, birth_day IS NOT NULL AS birth_date_valid, birth_day AS birth_date FROM checked
