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
h0 AS (SELECT u.*, CAST((CAST(user_id AS HUGEINT) + CAST(18446744073709551616 AS HUGEINT)) % CAST(18446744073709551616 AS HUGEINT) AS UHUGEINT) AS x FROM u),
h1 AS (SELECT * EXCLUDE (x), CAST(xor(CAST(CAST(2870177450012600269 AS UHUGEINT) AS UBIGINT), CAST((((((((((x) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT))) * CAST(2147483648 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) + ((((x) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT))) // CAST(8589934592 AS UHUGEINT))) * CAST(11400714785074694791 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS UBIGINT)) AS UHUGEINT) AS h FROM h0),
h2 AS (SELECT * EXCLUDE (h), (((((((h) * CAST(134217728 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) + (h) // CAST(137438953472 AS UHUGEINT))) * CAST(11400714785074694791 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) + CAST(9650029242287828579 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM h1),
h3 AS (SELECT * EXCLUDE (h), (((CAST(xor(CAST(h AS UBIGINT), CAST(h // CAST(8589934592 AS UHUGEINT) AS UBIGINT)) AS UHUGEINT)) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS h FROM h2),
h4 AS (SELECT * EXCLUDE (h), (((CAST(xor(CAST(h AS UBIGINT), CAST(h // CAST(536870912 AS UHUGEINT) AS UBIGINT)) AS UHUGEINT)) * CAST(1609587929392839161 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS h FROM h3),
ub AS (SELECT * EXCLUDE (h), CAST(CAST(xor(CAST(h AS UBIGINT), CAST(h // CAST(4294967296 AS UHUGEINT) AS UBIGINT)) AS UHUGEINT) % 50 AS INTEGER) AS bucket FROM h4),
b AS (SELECT exp_group, bucket, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes,
             CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS bucket_ctr
      FROM ub GROUP BY 1, 2),
vals AS (SELECT bucket_ctr AS v, count_if(exp_group = e.c) AS a, count_if(exp_group = e.t) AS b
          FROM b, e WHERE bucket_ctr IS NOT NULL GROUP BY 1),
acc AS (SELECT *, coalesce(sum(b) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_below FROM vals),
st AS (SELECT (SELECT c FROM e) AS control, (SELECT t FROM e) AS treatment,
              coalesce(sum(a), 0) AS n_c, coalesce(sum(b), 0) AS n_t,
              sum(a * (b_below + b / 2.0)) AS u, sum(pow(a + b, 3) - (a + b)) AS ties FROM acc),
sg AS (SELECT *, CAST(n_c AS DOUBLE) * n_t / 12 * (n_c + n_t + 1 - ties / NULLIF(CAST(n_c + n_t AS DOUBLE) * (n_c + n_t - 1), 0)) AS s2 FROM st),
zz AS (SELECT *, coalesce(n_c > 0 AND n_t > 0 AND s2 > 0, false) AS ok FROM sg),
z2 AS (SELECT *, CASE WHEN ok THEN u END AS uu, CASE WHEN ok THEN (abs(u - CAST(n_c AS DOUBLE) * n_t / 2) - 0.5) / sqrt(s2) END AS z FROM zz),
-- erfc(z/√2) = 2/√π ∫ exp(−s²) ds over [z/√2, z/√2 + 12], Simpson's rule
pv0 AS (SELECT z2.*, (SELECT sum(CASE WHEN k.k = 0 OR k.k = 4000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
                                  * exp(-pow(z2.z / sqrt(2) + k.k * 0.003, 2)))
                       FROM range(0, 4001) k(k)) AS simpson FROM z2),
pv AS (SELECT *, CASE WHEN z IS NULL THEN NULL ELSE least(1.0, 2 / sqrt(pi()) * 0.003 / 3 * simpson) END AS p_value FROM pv0)
SELECT CAST(control AS INTEGER) AS control, CAST(treatment AS INTEGER) AS treatment,
       CAST(n_c AS BIGINT) AS n_control, CAST(n_t AS BIGINT) AS n_treatment, uu AS u, z, p_value FROM pv
