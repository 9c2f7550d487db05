-- First and last use of each service and current attributes of every user of either log.
WITH rows AS (
    SELECT user_id, time, gender, age, os, source, country, exp_group, TRUE AS feed FROM feed_actions
    UNION ALL
    SELECT user_id, time, gender, age, os, source, country, NULL, FALSE FROM message_actions
)
SELECT
    user_id,
    min(time) AS first_seen,
    max(time) AS last_seen,
    CAST(min(time) FILTER (feed) AS DATE) AS first_feed_day,
    CAST(min(time) FILTER (NOT feed) AS DATE) AS first_message_day,
    count(DISTINCT CAST(time AS DATE)) AS active_days,
    (max({'t': time, 'v': gender}) FILTER (gender IS NOT NULL)).v AS gender,
    (max({'t': time, 'v': age}) FILTER (age IS NOT NULL)).v AS age,
    (max({'t': time, 'v': os}) FILTER (os IS NOT NULL)).v AS os,
    (max({'t': time, 'v': source}) FILTER (source IS NOT NULL)).v AS source,
    (max({'t': time, 'v': country}) FILTER (country IS NOT NULL)).v AS country,
    (max({'t': time, 'v': exp_group}) FILTER (exp_group IS NOT NULL)).v AS exp_group
FROM rows
GROUP BY user_id
