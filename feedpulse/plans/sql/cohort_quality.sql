WITH camp AS (SELECT * FROM ad_campaigns WHERE campaign_id = 103),
ud AS (SELECT CAST(time AS DATE) AS d, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
              bool_or(source = (SELECT source FROM camp)) AS has_source,
              bool_or((SELECT target_country FROM camp) IS NULL OR country = (SELECT target_country FROM camp)) AS has_country
       FROM feed_actions GROUP BY 1, 2),
fd AS (SELECT user_id, min(d) AS first_day FROM ud GROUP BY 1),
last AS (SELECT max(d) AS last_day FROM ud),
mem AS (SELECT fd.user_id, fd.first_day,
               CASE WHEN fd.first_day BETWEEN (SELECT start_date FROM camp) AND (SELECT end_date FROM camp)
                         AND coalesce(ud.has_source, false) AND coalesce(ud.has_country, false)
                    THEN 'campaign' ELSE 'other' END AS cohort
        FROM fd JOIN ud ON ud.user_id = fd.user_id AND ud.d = fd.first_day),
pu AS (SELECT m.user_id, m.cohort, m.first_day,
              bool_or(ud.d = m.first_day + 1) AS a1, bool_or(ud.d = m.first_day + 7) AS a7,
              sum(CASE WHEN ud.d BETWEEN m.first_day AND m.first_day + 6 THEN ud.likes ELSE 0 END) AS likes,
              sum(CASE WHEN ud.d BETWEEN m.first_day AND m.first_day + 6 THEN ud.views ELSE 0 END) AS views
       FROM mem m JOIN ud ON ud.user_id = m.user_id GROUP BY 1, 2, 3)
SELECT cohort, CAST(count(*) AS BIGINT) AS users,
       count_if(a1 AND first_day + 1 <= (SELECT last_day FROM last)) * 1.0
         / NULLIF(count_if(first_day + 1 <= (SELECT last_day FROM last)), 0) AS d1_retention,
       count_if(a7 AND first_day + 7 <= (SELECT last_day FROM last)) * 1.0
         / NULLIF(count_if(first_day + 7 <= (SELECT last_day FROM last)), 0) AS d7_retention,
       sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS ctr
FROM pu GROUP BY 1
