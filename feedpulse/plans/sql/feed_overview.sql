WITH r AS (SELECT CAST(time AS DATE) AS d, user_id, post_id, action FROM feed_actions),
g AS (SELECT 'day' AS grain, d AS period_start, * FROM r
      UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), * FROM r
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), * FROM r)
SELECT grain, period_start, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count_if(action = 'view') AS BIGINT) AS views, CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr,
       CAST(count(DISTINCT post_id) AS BIGINT) AS unique_posts
FROM g GROUP BY 1, 2
