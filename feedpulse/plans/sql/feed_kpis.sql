WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions)
SELECT p.d AS observation_date, CAST(p.d + 1 AS DATE) AS report_date,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS dau,
       CAST(count(f.user_id) FILTER (WHERE f.action = 'like') AS BIGINT) AS likes,
       CAST(count(f.user_id) FILTER (WHERE f.action = 'view') AS BIGINT) AS views,
       round_even(CAST(count(f.user_id) FILTER (WHERE f.action = 'like') AS DOUBLE)
                  / NULLIF(count(f.user_id) FILTER (WHERE f.action = 'view'), 0), 2) AS ctr
FROM p LEFT JOIN feed_actions f ON CAST(f.time AS DATE) = p.d
GROUP BY p.d
