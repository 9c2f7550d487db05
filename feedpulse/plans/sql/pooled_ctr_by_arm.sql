WITH e AS (SELECT max(CASE WHEN role = 'control' THEN exp_group END) AS c,
              max(CASE WHEN role = 'treatment' THEN exp_group END) AS t,
              min(start_date) AS s, max(end_date) AS en
       FROM experiments WHERE experiment_id = 2),
u AS (SELECT f.exp_group, f.user_id,
             CAST(count_if(f.action = 'like') AS BIGINT) AS likes, CAST(count_if(f.action = 'view') AS BIGINT) AS views,
             CAST(count_if(f.action = 'like') AS DOUBLE) / NULLIF(count_if(f.action = 'view'), 0) AS ctr
      FROM feed_actions f, e
      WHERE CAST(f.time AS DATE) BETWEEN e.s AND e.en AND f.exp_group IN (e.c, e.t)
      GROUP BY ALL)
SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_user_ctr,
       CAST(count(ctr) AS BIGINT) AS ctr_users
FROM u GROUP BY 1
