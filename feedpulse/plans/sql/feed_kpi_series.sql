WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions)
SELECT CAST(time AS DATE) AS observation_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       round_even(CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0), 3) AS ctr
FROM feed_actions, p
WHERE CAST(time AS DATE) BETWEEN p.d - 6 AND p.d
GROUP BY 1
