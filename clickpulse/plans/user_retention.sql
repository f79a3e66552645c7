-- Users of each first active day who are active on each day from it on.
WITH t AS (SELECT DISTINCT user_id, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS day FROM visit_actions),
a AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM t WHERE user_id IS NOT NULL AND day IS NOT NULL),
c AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM a GROUP BY cohort_day)
SELECT cohort_day, CAST(date_diff('day', cohort_day, day) AS INTEGER) AS day_no, CAST(count(*) AS BIGINT) AS users,
       CAST(any_value(cohort_users) AS BIGINT) AS cohort_users, count(*) / CAST(any_value(cohort_users) AS DOUBLE) AS share
FROM a JOIN c USING (cohort_day) GROUP BY cohort_day, day
