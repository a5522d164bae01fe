-- uses: list_state
SELECT user_id, count(*) AS n_entries, count(*) FILTER (WHERE status = 'Completed') AS n_completed,
       count(*) FILTER (WHERE status = 'Dropped') AS n_dropped, count(score) AS n_scored,
       CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS mean_score,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM list_state GROUP BY user_id
