WITH {{FEED_CHECKS}}
SELECT feed_row, email_ok AS email_valid FROM checked
