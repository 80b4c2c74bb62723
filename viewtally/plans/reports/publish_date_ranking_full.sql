SELECT publish_date, video_count, rank FROM date_ranking
