WITH ud AS (SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM feed_actions),
fs AS (SELECT user_id, min(CAST(time AS DATE)) AS first_sent FROM message_actions GROUP BY 1)
SELECT ud.d AS observation_date,
       CAST(count_if(fs.first_sent <= ud.d) AS BIGINT) AS dau,
       CAST(count(*) AS BIGINT) AS feed_dau,
       count_if(fs.first_sent <= ud.d)::DOUBLE / count(*) AS share
FROM ud LEFT JOIN fs USING (user_id)
GROUP BY 1
