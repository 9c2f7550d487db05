SELECT *, CAST(time AS DATE) AS event_date,
       CASE WHEN user_id IS NULL OR time IS NULL THEN 'missing_field'
            WHEN receiver_id IS NULL THEN 'missing_receiver' END AS reject_reason
FROM message_actions
