WITH active AS (SELECT DISTINCT user_id, date_trunc('month', updated_at) AS month FROM list_entries),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, month) AS months_since, count(*) AS n_active, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
