WITH dated AS (SELECT *, min(time) OVER (PARTITION BY post_id) AS first_seen FROM feed_actions)
SELECT post_id, first_seen, count(DISTINCT user_id) AS reach,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'like')::DOUBLE / nullif(count(*) FILTER (action = 'view'), 0) AS ctr,
       count(*) FILTER (action = 'view' AND time < first_seen + INTERVAL 24 HOUR) AS first_day_views,
       count(*) FILTER (action = 'like' AND time < first_seen + INTERVAL 24 HOUR) AS first_day_likes
FROM dated GROUP BY post_id, first_seen
