WITH ud AS (SELECT CAST(time AS DATE) AS d, user_id, max(source) AS source FROM feed_actions GROUP BY 1, 2),
fd AS (SELECT user_id, min(d) AS cohort_date FROM ud GROUP BY 1),
c AS (SELECT fd.user_id, fd.cohort_date, ud.source FROM fd JOIN ud ON ud.user_id = fd.user_id AND ud.d = fd.cohort_date),
sizes AS (SELECT source, cohort_date, count(*) AS cohort_size FROM c GROUP BY 1, 2),
last AS (SELECT max(d) AS last_day FROM ud),
grid AS (SELECT s.source, s.cohort_date, s.cohort_size, k.k AS day_number
         FROM sizes s, last, LATERAL (SELECT unnest(range(0, CAST(last.last_day - s.cohort_date AS BIGINT) + 1)) AS k) k),
act AS (SELECT c.source, c.cohort_date, CAST(ud.d - c.cohort_date AS BIGINT) AS day_number, count(*) AS retained
        FROM c JOIN ud ON ud.user_id = c.user_id GROUP BY 1, 2, 3)
SELECT g.source, g.cohort_date, CAST(g.day_number AS INTEGER) AS day_number, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.retained, 0) AS BIGINT) AS retained, coalesce(a.retained, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.source IS NOT DISTINCT FROM g.source AND a.cohort_date = g.cohort_date
     AND a.day_number = g.day_number
