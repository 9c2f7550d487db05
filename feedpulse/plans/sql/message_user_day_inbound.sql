WITH m AS (SELECT CAST(time AS DATE) AS event_date, user_id, receiver_id FROM message_actions WHERE receiver_id IS NOT NULL),
s AS (SELECT event_date, user_id, count(*) AS ms, count(DISTINCT receiver_id) AS us FROM m GROUP BY 1, 2),
r AS (SELECT event_date, receiver_id AS user_id, count(*) AS mr, count(DISTINCT user_id) AS ur FROM m GROUP BY 1, 2)
SELECT coalesce(s.event_date, r.event_date) AS event_date, coalesce(s.user_id, r.user_id) AS user_id,
       CAST(coalesce(s.ms, 0) AS BIGINT) AS messages_sent, CAST(coalesce(s.us, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(r.mr, 0) AS BIGINT) AS messages_received, CAST(coalesce(r.ur, 0) AS BIGINT) AS users_received
FROM s FULL OUTER JOIN r ON s.event_date = r.event_date AND s.user_id = r.user_id
