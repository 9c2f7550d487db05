WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions),
cur AS (SELECT count(DISTINCT user_id) AS s, count(*) AS n FROM message_actions, p WHERE CAST(time AS DATE) = p.d),
prev AS (SELECT count(DISTINCT user_id) AS s FROM message_actions, p WHERE CAST(time AS DATE) = p.d - 1)
SELECT p.d AS observation_date, CAST(p.d + 1 AS DATE) AS report_date,
       CAST(cur.s AS BIGINT) AS messages_sent,
       round_even(CAST(cur.s - prev.s AS DOUBLE) / NULLIF(prev.s, 0) * 100, 1) AS messages_diff,
       CAST(cur.n AS BIGINT) AS message_count
FROM p, cur, prev
