WITH p AS (SELECT max(CAST(time AS DATE)) AS d FROM feed_actions),
fr AS (SELECT * FROM feed_actions, p WHERE CAST(time AS DATE) = p.d),
mrw AS (SELECT * FROM message_actions, p WHERE CAST(time AS DATE) = p.d),
f AS (SELECT d AS event_date, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
             max(gender) AS gender, max(age) AS age, max(os) AS os FROM fr GROUP BY 1, 2),
m AS (SELECT d AS event_date, user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
             max(gender) AS gender, max(age) AS age, max(os) AS os FROM mrw GROUP BY 1, 2),
u AS (SELECT coalesce(f.event_date, m.event_date) AS event_date,
             coalesce(f.gender, m.gender) AS gender, coalesce(f.age, m.age) AS age, coalesce(f.os, m.os) AS os,
             coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
             coalesce(m.messages_sent, 0) AS messages_sent, coalesce(m.users_sent, 0) AS users_sent
      FROM f FULL OUTER JOIN m ON f.event_date = m.event_date AND f.user_id = m.user_id
           AND f.gender IS NOT DISTINCT FROM m.gender AND f.age IS NOT DISTINCT FROM m.age
           AND f.os IS NOT DISTINCT FROM m.os),
sent AS (
  SELECT event_date, 'os' AS dimension, CAST(os AS VARCHAR) AS dimension_value, sum(views) AS views, sum(likes) AS likes,
         sum(messages_sent) AS messages_sent, sum(users_sent) AS users_sent FROM u GROUP BY 1, 2, 3
  UNION ALL
  SELECT event_date, 'gender', CAST(gender AS VARCHAR), sum(views), sum(likes), sum(messages_sent), sum(users_sent) FROM u GROUP BY 1, 2, 3
  UNION ALL
  SELECT event_date, 'age', CAST(age AS VARCHAR), sum(views), sum(likes), sum(messages_sent), sum(users_sent) FROM u GROUP BY 1, 2, 3),
attrs AS (SELECT user_id, max(gender) AS gender, max(age) AS age, max(os) AS os FROM (
            SELECT user_id, gender, age, os FROM fr UNION ALL SELECT user_id, gender, age, os FROM mrw) GROUP BY 1),
got AS (SELECT d AS event_date, receiver_id AS user_id, count(*) AS mr, count(DISTINCT user_id) AS ur
        FROM mrw WHERE receiver_id IS NOT NULL GROUP BY 1, 2),
placed AS (SELECT got.*, a.user_id IS NOT NULL AS known, a.gender, a.age, a.os FROM got LEFT JOIN attrs a USING (user_id)),
recv AS (
  SELECT event_date, 'os' AS dimension, CASE WHEN known THEN CAST(os AS VARCHAR) ELSE 'unknown' END AS dimension_value,
         sum(mr) AS messages_received, sum(ur) AS users_received FROM placed GROUP BY 1, 2, 3
  UNION ALL
  SELECT event_date, 'gender', CASE WHEN known THEN CAST(gender AS VARCHAR) ELSE 'unknown' END, sum(mr), sum(ur) FROM placed GROUP BY 1, 2, 3
  UNION ALL
  SELECT event_date, 'age', CASE WHEN known THEN CAST(age AS VARCHAR) ELSE 'unknown' END, sum(mr), sum(ur) FROM placed GROUP BY 1, 2, 3)
SELECT coalesce(s.event_date, r.event_date) AS event_date, coalesce(s.dimension, r.dimension) AS dimension,
       coalesce(s.dimension_value, r.dimension_value) AS dimension_value,
       CAST(coalesce(s.views, 0) AS BIGINT) AS views, CAST(coalesce(s.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received,
       CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent
FROM sent s FULL OUTER JOIN recv r ON s.event_date = r.event_date AND s.dimension = r.dimension
     AND s.dimension_value IS NOT DISTINCT FROM r.dimension_value
