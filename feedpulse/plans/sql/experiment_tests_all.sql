WITH e AS (SELECT experiment_id, max(CASE WHEN role = 'control' THEN exp_group END) AS c,
              max(CASE WHEN role = 'treatment' THEN exp_group END) AS t,
              min(start_date) AS s, max(end_date) AS en
       FROM experiments GROUP BY 1),
u AS (SELECT e.experiment_id, f.exp_group, f.user_id,
             CAST(count_if(f.action = 'like') AS BIGINT) AS likes, CAST(count_if(f.action = 'view') AS BIGINT) AS views,
             CAST(count_if(f.action = 'like') AS DOUBLE) / NULLIF(count_if(f.action = 'view'), 0) AS ctr
      FROM feed_actions f JOIN e ON CAST(f.time AS DATE) BETWEEN e.s AND e.en AND f.exp_group IN (e.c, e.t)
      GROUP BY 1, 2, 3),
g AS (SELECT experiment_id, exp_group, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS g FROM u GROUP BY 1, 2),
sm AS (SELECT u.*, (u.likes + 5 * g.g) / (u.views + 5) AS smoothed_ctr FROM u JOIN g USING (experiment_id, exp_group)),
h0 AS (SELECT u.*, CAST((CAST(user_id AS HUGEINT) + CAST(18446744073709551616 AS HUGEINT)) % CAST(18446744073709551616 AS HUGEINT) AS UHUGEINT) AS x FROM u),
h1 AS (SELECT * EXCLUDE (x), CAST(xor(CAST(CAST(2870177450012600269 AS UHUGEINT) AS UBIGINT), CAST((((((((((x) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT))) * CAST(2147483648 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) + ((((x) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT))) // CAST(8589934592 AS UHUGEINT))) * CAST(11400714785074694791 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS UBIGINT)) AS UHUGEINT) AS h FROM h0),
h2 AS (SELECT * EXCLUDE (h), (((((((h) * CAST(134217728 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) + (h) // CAST(137438953472 AS UHUGEINT))) * CAST(11400714785074694791 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) + CAST(9650029242287828579 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM h1),
h3 AS (SELECT * EXCLUDE (h), (((CAST(xor(CAST(h AS UBIGINT), CAST(h // CAST(8589934592 AS UHUGEINT) AS UBIGINT)) AS UHUGEINT)) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS h FROM h2),
h4 AS (SELECT * EXCLUDE (h), (((CAST(xor(CAST(h AS UBIGINT), CAST(h // CAST(536870912 AS UHUGEINT) AS UBIGINT)) AS UHUGEINT)) * CAST(1609587929392839161 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS h FROM h3),
ub AS (SELECT * EXCLUDE (h), CAST(CAST(xor(CAST(h AS UBIGINT), CAST(h // CAST(4294967296 AS UHUGEINT) AS UBIGINT)) AS UHUGEINT) % 50 AS INTEGER) AS bucket FROM h4),
b AS (SELECT experiment_id, exp_group, bucket, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS bucket_ctr
      FROM ub GROUP BY 1, 2, 3),
w1_st AS (SELECT s.experiment_id,
               count(ctr) FILTER (WHERE exp_group = e.c) AS n_c, count(ctr) FILTER (WHERE exp_group = e.t) AS n_t,
               avg(ctr) FILTER (WHERE exp_group = e.c) AS m_c, avg(ctr) FILTER (WHERE exp_group = e.t) AS m_t,
               var_samp(ctr) FILTER (WHERE exp_group = e.c) AS v_c, var_samp(ctr) FILTER (WHERE exp_group = e.t) AS v_t
        FROM u s JOIN e USING (experiment_id) GROUP BY 1),
w1_w AS (SELECT *, v_c / n_c AS q_c, v_t / n_t AS q_t,
             coalesce(n_c >= 2 AND n_t >= 2 AND NOT (v_c = 0 AND v_t = 0), false) AS ok FROM w1_st),
w1_tt AS (SELECT *, CASE WHEN ok THEN (m_c - m_t) / sqrt(q_c + q_t) END AS t,
              CASE WHEN ok THEN (q_c + q_t) * (q_c + q_t) / (q_c * q_c / (n_c - 1) + q_t * q_t / (n_t - 1)) END AS df
       FROM w1_w),
w1_gr AS (SELECT *, sqrt(atan2(sqrt(df), abs(t))) / 4000 AS hh FROM w1_tt),
w1_pv0 AS (SELECT g.*, (SELECT sum(CASE WHEN k.k = 0 OR k.k = 4000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
                                  * 2 * (k.k * g.hh) * pow(sin((k.k * g.hh) * (k.k * g.hh)), g.df - 1))
                       FROM range(0, 4001) k(k)) AS simpson FROM w1_gr g),
w1 AS (SELECT experiment_id, 'welch_ctr' AS test, n_c, n_t, t AS statistic,
             CASE WHEN t IS NULL THEN NULL ELSE least(1.0,
               2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * hh / 3 * simpson) END AS p_value FROM w1_pv0),
w2_st AS (SELECT s.experiment_id,
               count(smoothed_ctr) FILTER (WHERE exp_group = e.c) AS n_c, count(smoothed_ctr) FILTER (WHERE exp_group = e.t) AS n_t,
               avg(smoothed_ctr) FILTER (WHERE exp_group = e.c) AS m_c, avg(smoothed_ctr) FILTER (WHERE exp_group = e.t) AS m_t,
               var_samp(smoothed_ctr) FILTER (WHERE exp_group = e.c) AS v_c, var_samp(smoothed_ctr) FILTER (WHERE exp_group = e.t) AS v_t
        FROM sm s JOIN e USING (experiment_id) GROUP BY 1),
w2_w AS (SELECT *, v_c / n_c AS q_c, v_t / n_t AS q_t,
             coalesce(n_c >= 2 AND n_t >= 2 AND NOT (v_c = 0 AND v_t = 0), false) AS ok FROM w2_st),
w2_tt AS (SELECT *, CASE WHEN ok THEN (m_c - m_t) / sqrt(q_c + q_t) END AS t,
              CASE WHEN ok THEN (q_c + q_t) * (q_c + q_t) / (q_c * q_c / (n_c - 1) + q_t * q_t / (n_t - 1)) END AS df
       FROM w2_w),
w2_gr AS (SELECT *, sqrt(atan2(sqrt(df), abs(t))) / 4000 AS hh FROM w2_tt),
w2_pv0 AS (SELECT g.*, (SELECT sum(CASE WHEN k.k = 0 OR k.k = 4000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
                                  * 2 * (k.k * g.hh) * pow(sin((k.k * g.hh) * (k.k * g.hh)), g.df - 1))
                       FROM range(0, 4001) k(k)) AS simpson FROM w2_gr g),
w2 AS (SELECT experiment_id, 'welch_smoothed_ctr' AS test, n_c, n_t, t AS statistic,
             CASE WHEN t IS NULL THEN NULL ELSE least(1.0,
               2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * hh / 3 * simpson) END AS p_value FROM w2_pv0),
m1_vals AS (SELECT s.experiment_id, ctr AS v, count_if(exp_group = e.c) AS a, count_if(exp_group = e.t) AS b
          FROM u s JOIN e USING (experiment_id) WHERE ctr IS NOT NULL GROUP BY 1, 2),
m1_acc AS (SELECT *, coalesce(sum(b) OVER (PARTITION BY experiment_id ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_below FROM m1_vals),
m1_st AS (SELECT experiment_id, coalesce(sum(a), 0) AS n_c, coalesce(sum(b), 0) AS n_t,
              sum(a * (b_below + b / 2.0)) AS u, sum(pow(a + b, 3) - (a + b)) AS ties FROM m1_acc GROUP BY 1),
m1_sg AS (SELECT *, CAST(n_c AS DOUBLE) * n_t / 12 * (n_c + n_t + 1 - ties / NULLIF(CAST(n_c + n_t AS DOUBLE) * (n_c + n_t - 1), 0)) AS s2 FROM m1_st),
m1_z AS (SELECT *, coalesce(n_c > 0 AND n_t > 0 AND s2 > 0, false) AS ok FROM m1_sg),
m1_z2 AS (SELECT *, CASE WHEN ok THEN u END AS uu, CASE WHEN ok THEN (abs(u - CAST(n_c AS DOUBLE) * n_t / 2) - 0.5) / sqrt(s2) END AS z FROM m1_z),
m1_pv0 AS (SELECT z2.*, (SELECT sum(CASE WHEN k.k = 0 OR k.k = 4000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
                                  * exp(-pow(z2.z / sqrt(2) + k.k * 0.003, 2)))
                       FROM range(0, 4001) k(k)) AS simpson FROM m1_z2 z2),
m1 AS (SELECT experiment_id, 'mann_whitney_ctr' AS test, n_c, n_t, uu AS statistic,
             CASE WHEN z IS NULL THEN NULL ELSE least(1.0, 2 / sqrt(pi()) * 0.003 / 3 * simpson) END AS p_value FROM m1_pv0),
w3_st AS (SELECT s.experiment_id,
               count(bucket_ctr) FILTER (WHERE exp_group = e.c) AS n_c, count(bucket_ctr) FILTER (WHERE exp_group = e.t) AS n_t,
               avg(bucket_ctr) FILTER (WHERE exp_group = e.c) AS m_c, avg(bucket_ctr) FILTER (WHERE exp_group = e.t) AS m_t,
               var_samp(bucket_ctr) FILTER (WHERE exp_group = e.c) AS v_c, var_samp(bucket_ctr) FILTER (WHERE exp_group = e.t) AS v_t
        FROM b s JOIN e USING (experiment_id) GROUP BY 1),
w3_w AS (SELECT *, v_c / n_c AS q_c, v_t / n_t AS q_t,
             coalesce(n_c >= 2 AND n_t >= 2 AND NOT (v_c = 0 AND v_t = 0), false) AS ok FROM w3_st),
w3_tt AS (SELECT *, CASE WHEN ok THEN (m_c - m_t) / sqrt(q_c + q_t) END AS t,
              CASE WHEN ok THEN (q_c + q_t) * (q_c + q_t) / (q_c * q_c / (n_c - 1) + q_t * q_t / (n_t - 1)) END AS df
       FROM w3_w),
w3_gr AS (SELECT *, sqrt(atan2(sqrt(df), abs(t))) / 4000 AS hh FROM w3_tt),
w3_pv0 AS (SELECT g.*, (SELECT sum(CASE WHEN k.k = 0 OR k.k = 4000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
                                  * 2 * (k.k * g.hh) * pow(sin((k.k * g.hh) * (k.k * g.hh)), g.df - 1))
                       FROM range(0, 4001) k(k)) AS simpson FROM w3_gr g),
w3 AS (SELECT experiment_id, 'welch_bucket_ctr' AS test, n_c, n_t, t AS statistic,
             CASE WHEN t IS NULL THEN NULL ELSE least(1.0,
               2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * hh / 3 * simpson) END AS p_value FROM w3_pv0),
m2_vals AS (SELECT s.experiment_id, bucket_ctr AS v, count_if(exp_group = e.c) AS a, count_if(exp_group = e.t) AS b
          FROM b s JOIN e USING (experiment_id) WHERE bucket_ctr IS NOT NULL GROUP BY 1, 2),
m2_acc AS (SELECT *, coalesce(sum(b) OVER (PARTITION BY experiment_id ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_below FROM m2_vals),
m2_st AS (SELECT experiment_id, coalesce(sum(a), 0) AS n_c, coalesce(sum(b), 0) AS n_t,
              sum(a * (b_below + b / 2.0)) AS u, sum(pow(a + b, 3) - (a + b)) AS ties FROM m2_acc GROUP BY 1),
m2_sg AS (SELECT *, CAST(n_c AS DOUBLE) * n_t / 12 * (n_c + n_t + 1 - ties / NULLIF(CAST(n_c + n_t AS DOUBLE) * (n_c + n_t - 1), 0)) AS s2 FROM m2_st),
m2_z AS (SELECT *, coalesce(n_c > 0 AND n_t > 0 AND s2 > 0, false) AS ok FROM m2_sg),
m2_z2 AS (SELECT *, CASE WHEN ok THEN u END AS uu, CASE WHEN ok THEN (abs(u - CAST(n_c AS DOUBLE) * n_t / 2) - 0.5) / sqrt(s2) END AS z FROM m2_z),
m2_pv0 AS (SELECT z2.*, (SELECT sum(CASE WHEN k.k = 0 OR k.k = 4000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
                                  * exp(-pow(z2.z / sqrt(2) + k.k * 0.003, 2)))
                       FROM range(0, 4001) k(k)) AS simpson FROM m2_z2 z2),
m2 AS (SELECT experiment_id, 'mann_whitney_bucket_ctr' AS test, n_c, n_t, uu AS statistic,
             CASE WHEN z IS NULL THEN NULL ELSE least(1.0, 2 / sqrt(pi()) * 0.003 / 3 * simpson) END AS p_value FROM m2_pv0),
allt AS (SELECT * FROM w1 UNION ALL SELECT * FROM w2 UNION ALL SELECT * FROM m1 UNION ALL SELECT * FROM w3 UNION ALL SELECT * FROM m2)
SELECT CAST(experiment_id AS BIGINT) AS experiment_id, test, CAST(n_c AS BIGINT) AS n_control, CAST(n_t AS BIGINT) AS n_treatment,
       CAST(statistic AS DOUBLE) AS statistic, CAST(p_value AS DOUBLE) AS p_value,
       CASE WHEN p_value IS NULL THEN NULL ELSE p_value <= 0.05 END AS reject
FROM allt
