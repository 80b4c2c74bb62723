WITH measured AS (
    SELECT video_id, coalesce(category_name, 'UNKNOWN') AS category_name,
           unnest([1, 2, 3, 4]) AS place,
           unnest(['views', 'likes', 'dislikes', 'comment_count']) AS measure,
           unnest([views, likes, dislikes, comment_count]) AS amount
    FROM latest_videos LEFT JOIN video_categories USING (category_id)
), points AS (
    SELECT x.category_name, x.measure AS measure_a, y.measure AS measure_b,
           CASE WHEN x.amount >= 0 AND y.amount >= 0 THEN x.amount END AS a,
           CASE WHEN x.amount >= 0 AND y.amount >= 0 THEN y.amount END AS b
    FROM measured x JOIN measured y ON x.video_id = y.video_id AND x.place < y.place
), ranked AS (
    SELECT *,
           CASE WHEN a >= 0 THEN (rank() OVER by_a + count(*) OVER by_a) / 2 END AS rank_a,
           CASE WHEN b >= 0 THEN (rank() OVER by_b + count(*) OVER by_b) / 2 END AS rank_b
    FROM points
    WINDOW by_a AS (PARTITION BY category_name, measure_a, measure_b ORDER BY a),
           by_b AS (PARTITION BY category_name, measure_a, measure_b ORDER BY b)
)
SELECT category_name, measure_a, measure_b, count(a) AS video_count,
       CASE WHEN min(a) < max(a) AND min(b) < max(b)
            THEN corr(ln(1 + a::DOUBLE), ln(1 + b::DOUBLE)) END AS log_pearson,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(rank_a, rank_b) END AS spearman
FROM ranked
GROUP BY category_name, measure_a, measure_b
