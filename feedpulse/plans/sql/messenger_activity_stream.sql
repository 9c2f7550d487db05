SELECT CAST(time AS DATE) AS observation_date, CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers
FROM message_actions GROUP BY 1
