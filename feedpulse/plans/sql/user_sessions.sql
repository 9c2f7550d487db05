WITH events AS (
    SELECT user_id, time, action, false AS sent FROM feed_actions
    UNION ALL
    SELECT user_id, time, NULL, receiver_id IS NOT NULL FROM message_actions
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, true)::INT AS opens
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY time)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time) AS session FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (sent) AS messages_sent
FROM numbered GROUP BY user_id, session
