SELECT rank::INT AS rank, channel_title, total_views,
       '("' || channel_title || '",' || total_views || ')' AS report_line
FROM channel_ranking
WHERE rank <= 10
