SELECT publish_date, video_count FROM date_ranking
