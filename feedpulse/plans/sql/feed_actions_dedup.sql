SELECT user_id, post_id, action, time, gender, age, os, source, country, exp_group,
       min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS deliveries
FROM feed_actions GROUP BY ALL
