WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions),
cur AS (SELECT count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
               count(DISTINCT post_id) AS posts
        FROM feed_actions, p WHERE CAST(time AS DATE) = p.d),
prev AS (SELECT count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
                count(DISTINCT post_id) AS posts
         FROM feed_actions, p WHERE CAST(time AS DATE) = p.d - 1)
SELECT p.d AS observation_date, CAST(p.d + 1 AS DATE) AS report_date,
       CAST(cur.likes AS BIGINT) AS likes,
       round_even(CAST(cur.likes - prev.likes AS DOUBLE) / NULLIF(prev.likes, 0) * 100, 1) AS likes_diff,
       CAST(cur.views AS BIGINT) AS views,
       round_even(CAST(cur.views - prev.views AS DOUBLE) / NULLIF(prev.views, 0) * 100, 1) AS views_diff,
       CAST(cur.posts AS BIGINT) AS unique_posts,
       round_even(CAST(cur.posts - prev.posts AS DOUBLE) / NULLIF(prev.posts, 0) * 100, 1) AS post_diff
FROM p, cur, prev
