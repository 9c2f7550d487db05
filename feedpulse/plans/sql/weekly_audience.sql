WITH w AS (SELECT DISTINCT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS wk, user_id FROM feed_actions),
f AS (SELECT user_id, min(wk) AS first_wk FROM w GROUP BY 1),
b AS (SELECT min(wk) AS lo, max(wk) AS hi FROM w),
weeks AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS wk FROM b),
act AS (SELECT w.wk, count_if(w.wk = f.first_wk) AS new_users, count_if(w.wk > f.first_wk) AS old_users
        FROM w JOIN f USING (user_id) GROUP BY 1),
gone AS (SELECT p.wk + 7 AS wk, count(*) AS gone_users FROM w p
         WHERE NOT EXISTS (SELECT 1 FROM w c WHERE c.user_id = p.user_id AND c.wk = p.wk + 7) GROUP BY 1)
SELECT weeks.wk AS week_start, CAST(coalesce(act.new_users, 0) AS BIGINT) AS new_users,
       CAST(coalesce(act.old_users, 0) AS BIGINT) AS old_users, CAST(coalesce(gone.gone_users, 0) AS BIGINT) AS gone_users
FROM weeks LEFT JOIN act ON act.wk = weeks.wk LEFT JOIN gone ON gone.wk = weeks.wk
