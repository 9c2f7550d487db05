WITH f AS (SELECT CAST(time AS DATE) AS event_date, user_id,
                  count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
                  max(gender) AS gender, max(age) AS age, max(os) AS os
           FROM feed_actions  GROUP BY 1, 2),
ms AS (SELECT CAST(time AS DATE) AS event_date, user_id, count(receiver_id) AS messages_sent,
              count(DISTINCT receiver_id) AS users_sent, count(*) AS n,
              max(gender) AS gender, max(age) AS age, max(os) AS os
       FROM message_actions  GROUP BY 1, 2),
mr AS (SELECT DISTINCT CAST(time AS DATE) AS event_date, receiver_id AS user_id FROM message_actions
       WHERE receiver_id IS NOT NULL),
m AS (SELECT ms.*, CASE WHEN mr.user_id IS NOT NULL THEN ms.n ELSE 0 END AS received
      FROM ms LEFT JOIN mr ON mr.event_date = ms.event_date AND mr.user_id = ms.user_id),
u AS (SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
             coalesce(f.gender, m.gender) AS gender, coalesce(f.age, m.age) AS age, coalesce(f.os, m.os) AS os,
             coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
             coalesce(m.messages_sent, 0) AS messages_sent, coalesce(m.users_sent, 0) AS users_sent,
             coalesce(m.received, 0) AS messages_received, coalesce(m.received, 0) AS users_received
      FROM f FULL OUTER JOIN m ON f.event_date = m.event_date AND f.user_id = m.user_id
           AND f.gender IS NOT DISTINCT FROM m.gender AND f.age IS NOT DISTINCT FROM m.age
           AND f.os IS NOT DISTINCT FROM m.os)
SELECT event_date, 'os' AS dimension, CAST(os AS VARCHAR) AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM u GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM u GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, 'age' AS dimension, CAST(age AS VARCHAR) AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM u GROUP BY 1, 2, 3
