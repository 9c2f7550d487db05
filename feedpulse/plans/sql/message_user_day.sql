WITH s AS (SELECT CAST(time AS DATE) AS event_date, user_id, count(receiver_id) AS messages_sent,
                  count(DISTINCT receiver_id) AS users_sent, count(*) AS n,
                  max(gender) AS gender, max(age) AS age, max(os) AS os
           FROM message_actions GROUP BY 1, 2),
r AS (SELECT DISTINCT CAST(time AS DATE) AS event_date, receiver_id AS user_id FROM message_actions
      WHERE receiver_id IS NOT NULL)
SELECT s.event_date, s.user_id, CAST(s.messages_sent AS BIGINT) AS messages_sent,
       CAST(s.users_sent AS BIGINT) AS users_sent,
       CAST(CASE WHEN r.user_id IS NOT NULL THEN s.n ELSE 0 END AS BIGINT) AS messages_received,
       CAST(CASE WHEN r.user_id IS NOT NULL THEN s.n ELSE 0 END AS BIGINT) AS users_received,
       s.gender, s.age, s.os
FROM s LEFT JOIN r ON r.event_date = s.event_date AND r.user_id = s.user_id
