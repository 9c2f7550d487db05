WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions),
s AS (SELECT DISTINCT user_id FROM message_actions),
cur AS (SELECT count(DISTINCT f.user_id) AS n FROM feed_actions f, p
        WHERE CAST(f.time AS DATE) = p.d AND f.user_id IN (SELECT user_id FROM s)),
prev AS (SELECT count(DISTINCT f.user_id) AS n FROM feed_actions f, p
         WHERE CAST(f.time AS DATE) = p.d - 1 AND f.user_id IN (SELECT user_id FROM s))
SELECT p.d AS observation_date, CAST(p.d + 1 AS DATE) AS report_date, CAST(cur.n AS BIGINT) AS dau,
       round_even(CAST(cur.n - prev.n AS DOUBLE) / NULLIF(prev.n, 0) * 100, 1) AS dau_diff
FROM p, cur, prev
