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
hv AS (SELECT exp_group, CAST(ctr AS DOUBLE) AS v FROM u),
hx AS (SELECT max(v) AS h FROM hv),
grp AS (SELECT DISTINCT exp_group FROM hv),
grid AS (SELECT grp.*, CAST(k.k AS INTEGER) AS bin FROM grp, range(0, 50) k(k)),
hb AS (SELECT exp_group, CASE WHEN v >= h THEN 49 ELSE CAST(floor(v * 50 / h) AS INTEGER) END AS bin0, v, h
       FROM hv, hx WHERE v IS NOT NULL),
hc AS (SELECT exp_group, CASE WHEN bin0 > 0 AND v < h * bin0 / 50 THEN bin0 - 1
                       WHEN bin0 < 49 AND v >= h * (bin0 + 1) / 50 THEN bin0 + 1 ELSE bin0 END AS bin
       FROM hb),
cnt AS (SELECT exp_group, bin, count(*) AS n FROM hc GROUP BY ALL)
SELECT grid.exp_group, grid.bin, hx.h * grid.bin / 50 AS bin_low, hx.h * (grid.bin + 1) / 50 AS bin_high,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS units
FROM grid CROSS JOIN hx LEFT JOIN cnt ON cnt.exp_group IS NOT DISTINCT FROM grid.exp_group AND cnt.bin = grid.bin
