-- Actions and minutes per session, by the session's earliest load date.
WITH sessions AS (
    SELECT session_id, min(date) AS date, count(*) AS actions,
           date_diff('second', min(ts), max(ts)) / 60 AS minutes
    FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(action_time, 'T', ' ') AS TIMESTAMP) END AS ts FROM user_visit_action)
    GROUP BY session_id
)
SELECT date, count(*) AS sessions,
       quantile_disc(actions, 0.5) AS actions_p50, quantile_disc(actions, 0.9) AS actions_p90,
       quantile_disc(actions, 0.99) AS actions_p99, max(actions) AS actions_max,
       quantile_disc(minutes, 0.5) AS minutes_p50, quantile_disc(minutes, 0.9) AS minutes_p90,
       quantile_disc(minutes, 0.99) AS minutes_p99, max(minutes) AS minutes_max
FROM sessions GROUP BY date
