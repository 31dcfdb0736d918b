WITH {{FEED_CHECKS}}
SELECT feed_row, row_number() OVER (ORDER BY feed_row) AS id FROM accepted
