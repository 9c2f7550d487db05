SELECT 'feed' AS log, CAST(time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(received_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 7 HOUR) AS BIGINT) AS late_rows,
       count_if(received_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 7 HOUR)::DOUBLE / count(*) AS late_share,
       max(received_at) AS last_received_at
FROM feed_actions GROUP BY 1, 2
UNION ALL
SELECT 'messages', CAST(time AS DATE), CAST(count(*) AS BIGINT),
       CAST(count_if(received_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 7 HOUR) AS BIGINT),
       count_if(received_at >= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 7 HOUR)::DOUBLE / count(*),
       max(received_at)
FROM message_actions GROUP BY 1, 2
