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
      FROM ub GROUP BY 1, 2)
SELECT exp_group, CAST(count(bucket_ctr) AS BIGINT) AS buckets, avg(bucket_ctr) AS mean_bucket_ctr,
       CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS pooled_ctr FROM b GROUP BY 1
