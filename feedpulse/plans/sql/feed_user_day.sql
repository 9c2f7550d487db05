SELECT CAST(time AS DATE) AS event_date, user_id,
       CAST(count_if(action = 'like') AS BIGINT) AS likes, CAST(count_if(action = 'view') AS BIGINT) AS views,
       max(gender) AS gender, max(age) AS age, max(os) AS os
FROM feed_actions GROUP BY 1, 2
