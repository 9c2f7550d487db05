WITH times AS (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions),
slots AS (
    SELECT unnest(generate_series(date_trunc('day', min(time)), max(time), INTERVAL 15 MINUTE)) AS window_start FROM times
), found AS (
    SELECT 'active_users' AS metric, time_bucket(INTERVAL 15 MINUTE, time) AS window_start, count(DISTINCT user_id) AS value FROM feed_actions GROUP BY ALL
    UNION ALL
    SELECT action || 's', time_bucket(INTERVAL 15 MINUTE, time), count(*) FROM feed_actions WHERE action IN ('view', 'like') GROUP BY ALL
    UNION ALL
    SELECT 'messages', time_bucket(INTERVAL 15 MINUTE, time), count(*) FROM message_actions GROUP BY ALL
), series AS (
    SELECT metric, s.window_start, coalesce(f.value, 0) AS value
    FROM slots s CROSS JOIN (SELECT unnest(['active_users', 'views', 'likes', 'messages']) AS metric) m
    LEFT JOIN found f USING (metric, window_start)
), judged AS (
    SELECT a.metric, a.window_start, a.value, quantile_cont(b.value::DOUBLE, 0.25) AS q1, quantile_cont(b.value::DOUBLE, 0.75) AS q3
    FROM series a JOIN series b
      ON a.metric = b.metric AND a.window_start::TIME = b.window_start::TIME
     AND b.window_start >= a.window_start - INTERVAL 7 DAY AND b.window_start < a.window_start
    GROUP BY ALL HAVING count(*) = 7
)
SELECT metric, window_start, value, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
FROM judged WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
