WITH {{FEED_CHECKS}}
SELECT feed_row, visit_date AS last_visit_date FROM checked
