SELECT *, CAST(time AS DATE) AS event_date,
       CASE WHEN user_id IS NULL OR post_id IS NULL OR action IS NULL OR time IS NULL OR exp_group IS NULL THEN 'missing_field'
            WHEN action NOT IN ('view', 'like') THEN 'bad_action' END AS reject_reason
FROM feed_actions
