WITH RECURSIVE titled AS (
    SELECT video_id, trimmed_channel AS title, views
    FROM distinct_readings
    WHERE trimmed_channel <> ''
), titles AS (
    SELECT title, coalesce(sum(views), 0)::BIGINT AS title_views FROM titled GROUP BY title
), video_titles AS (
    SELECT DISTINCT video_id, title FROM titled
), links AS (
    SELECT DISTINCT a.title, b.title AS linked
    FROM video_titles a JOIN video_titles b USING (video_id)
), reachable(title, other) AS (
    SELECT title, title FROM titles
    UNION
    SELECT reachable.title, links.linked FROM reachable JOIN links ON links.title = reachable.other
)
SELECT title AS channel_title, group_title,
       count(*) OVER (PARTITION BY group_title) AS group_size,
       title_views,
       sum(title_views) OVER (PARTITION BY group_title)::BIGINT AS group_views
FROM titles
JOIN (SELECT title, min(other) AS group_title FROM reachable GROUP BY title) USING (title)
