-- uses: list_state
SELECT from_status, to_status, count(*) AS n_transitions FROM (
    SELECT lag(status) OVER w AS from_status, status AS to_status, lag(update_id) OVER w AS prev_id
    FROM (SELECT DISTINCT ON (update_id) * FROM feed_clean ORDER BY update_id, updated_at DESC, user_id DESC, anime_id DESC, status DESC NULLS LAST, score DESC NULLS LAST, episodes_seen DESC NULLS LAST)
    WINDOW w AS (PARTITION BY user_id, anime_id ORDER BY updated_at, update_id))
WHERE prev_id IS NOT NULL
GROUP BY from_status, to_status
