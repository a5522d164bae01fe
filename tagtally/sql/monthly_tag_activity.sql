-- uses: catalogue, list_state
WITH updates AS (SELECT DISTINCT ON (update_id) * FROM feed_clean ORDER BY update_id, updated_at DESC, user_id DESC, anime_id DESC, status DESC NULLS LAST, score DESC NULLS LAST, episodes_seen DESC NULLS LAST)
SELECT t.tag, CAST(date_trunc('month', timezone('UTC', u.updated_at)) AS DATE) AS month, count(*) AS n_updates,
       count(DISTINCT u.user_id) AS n_users, count(*) FILTER (WHERE u.status = 'Completed') AS n_completed
FROM updates u JOIN current_catalogue c ON c.item_id = u.anime_id,
     unnest(list_distinct(list_filter(c.tags, lambda x: x <> 'Unknown'))) AS t(tag)
GROUP BY 1, 2
