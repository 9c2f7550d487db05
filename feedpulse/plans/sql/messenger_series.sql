WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions)
SELECT CAST(time AS DATE) AS observation_date, CAST(count(DISTINCT user_id) AS BIGINT) AS messages_sent,
       CAST(count(*) AS BIGINT) AS message_count
FROM message_actions, p
WHERE CAST(time AS DATE) BETWEEN p.d - 6 AND p.d
GROUP BY 1
