SELECT rank::INT AS date_rank, publish_date,
       row_number() OVER (PARTITION BY rank ORDER BY sum(views) DESC, channel_title)::INT
           AS channel_rank,
       channel_title, sum(views)::BIGINT AS total_views
FROM report_values JOIN date_ranking USING (publish_date)
WHERE rank <= 10
GROUP BY rank, publish_date, channel_title
QUALIFY channel_rank <= 10
