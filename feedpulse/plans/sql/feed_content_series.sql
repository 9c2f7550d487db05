WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions)
SELECT CAST(time AS DATE) AS observation_date,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count(DISTINCT post_id) AS BIGINT) AS unique_posts
FROM feed_actions, p
WHERE CAST(time AS DATE) BETWEEN p.d - 6 AND p.d
GROUP BY 1
