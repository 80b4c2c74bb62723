WITH first_days AS (
    SELECT video_id, market, min(list_day) AS first_day, count(*) OVER (PARTITION BY market) AS size
    FROM listings
    GROUP BY video_id, market
)
SELECT a.market AS market_a, b.market AS market_b, count(*) AS shared_videos,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) FILTER (a.first_day < b.first_day) AS a_first,
       count(*) FILTER (b.first_day < a.first_day) AS b_first
FROM first_days a JOIN first_days b ON a.video_id = b.video_id AND a.market < b.market
GROUP BY a.market, b.market, a.size, b.size
