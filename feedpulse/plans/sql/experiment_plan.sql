-- What tests of one to four weeks could detect, judged by the log's last days.
WITH last AS (SELECT max(CAST(time AS DATE)) AS day FROM feed_actions),
units AS (
    SELECT n.d AS days, f.user_id, count(*) FILTER (f.action = 'like') AS likes, count(*) FILTER (f.action = 'view') AS views
    FROM (VALUES (7), (14), (21), (28)) AS n(d), last, feed_actions AS f
    WHERE CAST(f.time AS DATE) > last.day - n.d
    GROUP BY ALL
),
vals AS (
    SELECT days, 'ctr' AS metric, likes / nullif(views, 0) AS v FROM units
    UNION ALL SELECT days, 'likes', likes FROM units
    UNION ALL SELECT days, 'views', views FROM units
),
stats AS (SELECT days, metric, count(v) AS users, avg(v) AS mean, stddev_samp(v) AS std, 0.2 * count(v)::DOUBLE AS arm_users FROM vals GROUP BY ALL)
SELECT
    days::INT AS days, metric, users, mean, std, arm_users,
    2.801585 * std * sqrt(2 / arm_users) AS detectable_change,
    100 * 2.801585 * std * sqrt(2 / arm_users) / nullif(mean, 0) AS detectable_percent
FROM stats
