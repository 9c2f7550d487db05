WITH e AS (SELECT max(CASE WHEN role = 'control' THEN exp_group END) AS c,
              max(CASE WHEN role = 'treatment' THEN exp_group END) AS t,
              min(start_date) AS s, max(end_date) AS en
       FROM experiments WHERE experiment_id = 2),
u AS (SELECT f.exp_group, f.user_id,
             CAST(count_if(f.action = 'like') AS BIGINT) AS likes, CAST(count_if(f.action = 'view') AS BIGINT) AS views,
             CAST(count_if(f.action = 'like') AS DOUBLE) / NULLIF(count_if(f.action = 'view'), 0) AS ctr
      FROM feed_actions f, e
      WHERE CAST(f.time AS DATE) BETWEEN e.s AND e.en AND f.exp_group IN (e.c, e.t)
      GROUP BY ALL),
vals AS (SELECT ctr, count(*) AS n FROM u WHERE ctr IS NOT NULL GROUP BY 1),
r AS (SELECT ctr, coalesce(sum(n) OVER (ORDER BY ctr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + (n + 1) / 2.0 AS mid_rank FROM vals)
SELECT u.exp_group, u.user_id, u.ctr, CAST(r.mid_rank AS DOUBLE) AS mid_rank FROM u JOIN r USING (ctr)
