WITH r AS (SELECT CAST(time AS DATE) AS d, user_id, os, source, country, gender, age FROM feed_actions
           WHERE CAST(time AS DATE) BETWEEN DATE '2024-06-22' - 7 AND DATE '2024-06-22'),
s AS (SELECT DISTINCT d, user_id, 'os' AS dimension, CAST(os AS VARCHAR) AS dimension_value FROM r
      UNION SELECT DISTINCT d, user_id, 'source', CAST(source AS VARCHAR) FROM r
      UNION SELECT DISTINCT d, user_id, 'country', CAST(country AS VARCHAR) FROM r
      UNION SELECT DISTINCT d, user_id, 'gender', CAST(gender AS VARCHAR) FROM r
      UNION SELECT DISTINCT d, user_id, 'age', CAST(age AS VARCHAR) FROM r),
daily AS (SELECT d, dimension, dimension_value, count(*) AS users FROM s GROUP BY 1, 2, 3),
a AS (SELECT dimension, dimension_value,
             CAST(sum(CASE WHEN d = DATE '2024-06-22' THEN users ELSE 0 END) AS BIGINT) AS dau,
             sum(CASE WHEN d < DATE '2024-06-22' THEN users ELSE 0 END) AS before,
             sum(CASE WHEN d < DATE '2024-06-22' THEN users ELSE 0 END) / 7.0 AS baseline_dau
      FROM daily GROUP BY 1, 2)
SELECT dimension, dimension_value, dau, baseline_dau, baseline_dau - dau AS loss,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY before - 7 * dau DESC) AS INTEGER) AS loss_rank
FROM a
