SELECT feed_row,
    {{CLEANED_COLUMNS}}
FROM visit_feed
