-- uses: list_state
WITH months AS (
    SELECT m FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS g(m)
),
snap AS (
    SELECT mo.m, f.anime_id, f.status,
           row_number() OVER (PARTITION BY mo.m, f.user_id, f.anime_id ORDER BY f.updated_at DESC, f.update_id DESC, f.status DESC NULLS LAST) AS rn
    FROM months mo JOIN feed_clean f ON timezone('UTC', f.updated_at) < mo.m + INTERVAL 1 MONTH
)
SELECT CAST(m AS DATE) AS month, anime_id, count(*) AS n_entries,
       count(*) FILTER (WHERE status = 'Watching') AS watching,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'On-Hold') AS on_hold,
       count(*) FILTER (WHERE status = 'Dropped') AS dropped,
       count(*) FILTER (WHERE status = 'Plan to Watch') AS plan_to_watch
FROM snap WHERE rn = 1 GROUP BY 1, 2
