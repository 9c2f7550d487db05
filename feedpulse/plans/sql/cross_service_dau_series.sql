WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions)
SELECT CAST(f.time AS DATE) AS observation_date, CAST(count(DISTINCT f.user_id) AS BIGINT) AS dau
FROM feed_actions f, p
WHERE CAST(f.time AS DATE) BETWEEN p.d - 6 AND p.d
  AND f.user_id IN (SELECT user_id FROM message_actions)
GROUP BY 1
