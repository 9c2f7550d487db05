SELECT time_bucket(INTERVAL 15 MINUTE, time) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE AS window_end,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count_if(action = 'view') AS BIGINT) AS views, CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr,
       CAST(count(DISTINCT post_id) AS BIGINT) AS unique_posts
FROM feed_actions GROUP BY 1, 2
