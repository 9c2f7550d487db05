WITH fd AS (SELECT CAST(time AS DATE) AS d, count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
                   count(DISTINCT post_id) AS unique_posts FROM feed_actions GROUP BY 1),
md AS (SELECT CAST(time AS DATE) AS d, count(DISTINCT user_id) AS senders FROM message_actions GROUP BY 1),
xd AS (SELECT CAST(time AS DATE) AS d, count(DISTINCT user_id) AS app_dau FROM feed_actions
       WHERE user_id IN (SELECT user_id FROM message_actions) GROUP BY 1),
days AS (SELECT d FROM fd UNION SELECT d FROM md),
v AS (SELECT days.d, coalesce(fd.likes, 0) AS likes, coalesce(fd.views, 0) AS views,
             coalesce(fd.unique_posts, 0) AS unique_posts, coalesce(md.senders, 0) AS senders,
             coalesce(xd.app_dau, 0) AS app_dau
      FROM days LEFT JOIN fd USING (d) LEFT JOIN md USING (d) LEFT JOIN xd USING (d))
SELECT c.d AS observation_date,
       CAST(c.likes AS BIGINT) AS likes, round_even(CAST(c.likes - q.likes AS DOUBLE) / NULLIF(q.likes, 0) * 100, 1) AS likes_diff,
       CAST(c.views AS BIGINT) AS views, round_even(CAST(c.views - q.views AS DOUBLE) / NULLIF(q.views, 0) * 100, 1) AS views_diff,
       CAST(c.unique_posts AS BIGINT) AS unique_posts,
       round_even(CAST(c.unique_posts - q.unique_posts AS DOUBLE) / NULLIF(q.unique_posts, 0) * 100, 1) AS post_diff,
       CAST(c.senders AS BIGINT) AS senders,
       round_even(CAST(c.senders - q.senders AS DOUBLE) / NULLIF(q.senders, 0) * 100, 1) AS senders_diff,
       CAST(c.app_dau AS BIGINT) AS app_dau,
       round_even(CAST(c.app_dau - q.app_dau AS DOUBLE) / NULLIF(q.app_dau, 0) * 100, 1) AS app_dau_diff
FROM v c LEFT JOIN v q ON q.d = c.d - 1
