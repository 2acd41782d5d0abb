-- Raw action rows whose action_time is missing or unreadable, with the reason.
WITH judged AS (
    SELECT *,
           CASE WHEN action_time IS NULL THEN 'missing_action_time'
                WHEN NOT regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                     OR try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL
                     THEN 'bad_action_time' END AS reason
    FROM user_visit_action
)
SELECT * FROM judged WHERE reason IS NOT NULL
