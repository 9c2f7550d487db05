WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions),
f AS (SELECT CAST(time AS DATE) AS d, count(DISTINCT user_id) AS dau, count_if(action = 'like') AS likes,
             count_if(action = 'view') AS views, count(DISTINCT post_id) AS posts
      FROM feed_actions, p WHERE CAST(time AS DATE) BETWEEN p.d - 6 AND p.d GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS d, count(DISTINCT user_id) AS s
      FROM message_actions, p WHERE CAST(time AS DATE) BETWEEN p.d - 6 AND p.d GROUP BY 1),
x AS (SELECT CAST(time AS DATE) AS d, count(DISTINCT user_id) AS n FROM feed_actions, p
      WHERE CAST(time AS DATE) BETWEEN p.d - 6 AND p.d AND user_id IN (SELECT user_id FROM message_actions) GROUP BY 1)
SELECT 'feed' AS report, 'dau' AS metric, d AS observation_date, CAST(dau AS DOUBLE) AS value FROM f
UNION ALL SELECT 'feed', 'likes', d, CAST(likes AS DOUBLE) FROM f
UNION ALL SELECT 'feed', 'views', d, CAST(views AS DOUBLE) FROM f
UNION ALL SELECT 'feed', 'ctr', d, round_even(likes::DOUBLE / NULLIF(views, 0), 3) FROM f
UNION ALL SELECT 'app', 'likes', d, CAST(likes AS DOUBLE) FROM f
UNION ALL SELECT 'app', 'views', d, CAST(views AS DOUBLE) FROM f
UNION ALL SELECT 'app', 'unique_posts', d, CAST(posts AS DOUBLE) FROM f
UNION ALL SELECT 'app', 'messages_sent', d, CAST(s AS DOUBLE) FROM m
UNION ALL SELECT 'app', 'dau', d, CAST(n AS DOUBLE) FROM x WHERE n > 0
