-- uses: list_state
SELECT anime_id, CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE) AS month, count(*) AS n_updates,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (WHERE status = 'Completed') AS n_completed
FROM (SELECT DISTINCT ON (update_id) * FROM feed_clean ORDER BY update_id, updated_at DESC, user_id DESC, anime_id DESC, status DESC NULLS LAST, score DESC NULLS LAST, episodes_seen DESC NULLS LAST)
GROUP BY 1, 2
