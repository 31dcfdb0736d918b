WITH {{FEED_CHECKS}}
SELECT feed_row, reject_reason FROM checked
