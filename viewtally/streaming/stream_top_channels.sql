SELECT rank::INT AS rank, channel_title, total_views FROM channel_ranking WHERE rank <= 10
