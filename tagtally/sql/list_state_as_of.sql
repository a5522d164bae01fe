-- uses: list_state
SELECT user_id, anime_id, update_id, status, score, episodes_seen, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, anime_id
                                 ORDER BY updated_at DESC, update_id DESC, status DESC NULLS LAST,
                                          score DESC NULLS LAST, episodes_seen DESC NULLS LAST) AS rn
    FROM feed_clean WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
WHERE rn = 1
