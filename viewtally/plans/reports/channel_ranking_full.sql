SELECT channel_title, total_views, rank FROM channel_ranking
