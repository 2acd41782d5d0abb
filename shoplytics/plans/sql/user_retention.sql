-- Users active n days after the day they were first seen.
WITH days AS (
    SELECT DISTINCT user_id, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(action_time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS day FROM user_visit_action
), firsts AS (
    SELECT user_id, min(day) AS first_day FROM days WHERE day IS NOT NULL GROUP BY user_id
), sizes AS (
    SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day
)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day)
WHERE day IS NOT NULL GROUP BY first_day, day
