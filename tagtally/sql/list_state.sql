feed_clean AS (
    SELECT update_id, user_id, anime_id, CASE lower(translate(regexp_replace(status, '^\s+|\s+$', '', 'g'), '_-', '  '))
             WHEN 'watching' THEN 'Watching' WHEN 'completed' THEN 'Completed' WHEN 'on hold' THEN 'On-Hold'
             WHEN 'dropped' THEN 'Dropped' WHEN 'plan to watch' THEN 'Plan to Watch' END AS status,
           CASE WHEN score BETWEEN 1 AND 10 THEN score END AS score, episodes_seen, updated_at, received_at
    FROM list_entries
),
list_state AS (
    SELECT user_id, anime_id, update_id, status, score, episodes_seen, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, anime_id
                                     ORDER BY updated_at DESC, update_id DESC, status DESC NULLS LAST,
                                              score DESC NULLS LAST, episodes_seen DESC NULLS LAST) AS rn
        FROM feed_clean)
    WHERE rn = 1
),
title_counts AS (
    SELECT anime_id, count(*) AS n_entries,
           count(*) FILTER (WHERE status = 'Watching') AS watching,
           count(*) FILTER (WHERE status = 'Completed') AS completed,
           count(*) FILTER (WHERE status = 'On-Hold') AS on_hold,
           count(*) FILTER (WHERE status = 'Dropped') AS dropped,
           count(*) FILTER (WHERE status = 'Plan to Watch') AS plan_to_watch,
           [count(*) FILTER (WHERE score = 1), count(*) FILTER (WHERE score = 2), count(*) FILTER (WHERE score = 3), count(*) FILTER (WHERE score = 4), count(*) FILTER (WHERE score = 5), count(*) FILTER (WHERE score = 6), count(*) FILTER (WHERE score = 7), count(*) FILTER (WHERE score = 8), count(*) FILTER (WHERE score = 9), count(*) FILTER (WHERE score = 10)] AS votes,
           count(score) AS n_scored,
           CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS mean_score
    FROM list_state GROUP BY anime_id
)
