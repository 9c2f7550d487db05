WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM feed_actions),
m AS (SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM message_actions),
j AS (SELECT coalesce(f.d, m.d) AS d, f.user_id IS NOT NULL AS in_f, m.user_id IS NOT NULL AS in_m
      FROM f FULL OUTER JOIN m ON f.d = m.d AND f.user_id = m.user_id)
SELECT d AS event_date, CAST(count_if(in_f AND NOT in_m) AS BIGINT) AS feed_only,
       CAST(count_if(in_m AND NOT in_f) AS BIGINT) AS messenger_only,
       CAST(count_if(in_f AND in_m) AS BIGINT) AS both, CAST(count(*) AS BIGINT) AS total
FROM j GROUP BY 1
