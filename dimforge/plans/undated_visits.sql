WITH {{FEED_CHECKS}}
SELECT a.feed_row, a.insurance_number, f.last_visit_date AS visit_text
FROM accepted a JOIN visit_feed f USING (feed_row)
WHERE a.visit_date IS NULL
