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
st AS (SELECT max(e.c) AS control, max(e.t) AS treatment,
               count(bucket_ctr) FILTER (WHERE exp_group = e.c) AS n_c, count(bucket_ctr) FILTER (WHERE exp_group = e.t) AS n_t,
               avg(bucket_ctr) FILTER (WHERE exp_group = e.c) AS m_c, avg(bucket_ctr) FILTER (WHERE exp_group = e.t) AS m_t,
               var_samp(bucket_ctr) FILTER (WHERE exp_group = e.c) AS v_c, var_samp(bucket_ctr) FILTER (WHERE exp_group = e.t) AS v_t
        FROM b, e ),
w AS (SELECT *, v_c / n_c AS q_c, v_t / n_t AS q_t,
             coalesce(n_c >= 2 AND n_t >= 2 AND NOT (v_c = 0 AND v_t = 0), false) AS ok FROM st),
tt AS (SELECT *, CASE WHEN ok THEN (m_c - m_t) / sqrt(q_c + q_t) END AS t,
              CASE WHEN ok THEN (q_c + q_t) * (q_c + q_t) / (q_c * q_c / (n_c - 1) + q_t * q_t / (n_t - 1)) END AS df
       FROM w),
-- two-sided Student-t tail: 2·Γ((ν+1)/2)/(√π·Γ(ν/2)) · ∫ sin^(ν−1)φ dφ over [0, atan(√ν/|t|)];
-- with φ = w² the integrand 2w·sin^(ν−1)(w²) is smooth, and Simpson's rule is accurate
gr AS (SELECT *, sqrt(atan2(sqrt(df), abs(t))) / 4000 AS hh FROM tt),
pv0 AS (SELECT gr.*, (SELECT sum(CASE WHEN k.k = 0 OR k.k = 4000 THEN 1 WHEN k.k % 2 = 1 THEN 4 ELSE 2 END
                                  * 2 * (k.k * gr.hh) * pow(sin((k.k * gr.hh) * (k.k * gr.hh)), gr.df - 1))
                       FROM range(0, 4001) k(k)) AS simpson FROM gr),
pv AS (SELECT *, CASE WHEN t IS NULL THEN NULL ELSE least(1.0,
              2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * hh / 3 * simpson) END AS p_value FROM pv0)
SELECT CAST(control AS INTEGER) AS control, CAST(treatment AS INTEGER) AS treatment,
       CAST(n_c AS BIGINT) AS n_control, CAST(n_t AS BIGINT) AS n_treatment,
       m_c AS mean_control, m_t AS mean_treatment, t, df, p_value FROM pv
