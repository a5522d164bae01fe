-- uses: list_state
WITH viewers AS (
    SELECT anime_id, episodes_seen AS episode, count(*) AS n, count(*) FILTER (WHERE status = 'Dropped') AS n_dropped
    FROM list_state WHERE status IN ('Watching', 'Completed', 'On-Hold', 'Dropped') AND episodes_seen >= 0
    GROUP BY anime_id, episodes_seen
),
drops AS (
    SELECT d.anime_id, d.episode, sum(v.n) AS n_reached, d.n_dropped
    FROM viewers d JOIN viewers v ON v.anime_id = d.anime_id AND v.episode >= d.episode
    WHERE d.n_dropped > 0 GROUP BY d.anime_id, d.episode, d.n_dropped
)
SELECT a.anime_id, a.episode, a.n_reached, a.n_dropped, product(1 - b.n_dropped / b.n_reached) AS retention
FROM drops a JOIN drops b ON b.anime_id = a.anime_id AND b.episode <= a.episode
GROUP BY a.anime_id, a.episode, a.n_reached, a.n_dropped
