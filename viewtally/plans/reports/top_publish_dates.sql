SELECT rank::INT AS rank, publish_date, video_count,
       '(' || publish_date || ', ' || video_count || ')' AS report_line
FROM date_ranking
WHERE rank <= 10
