SELECT user_id, receiver_id, time, gender, age, os, source, country,
       min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS deliveries
FROM message_actions GROUP BY ALL
