-- uses: list_state
WITH done AS (SELECT DISTINCT user_id, anime_id FROM list_state WHERE status = 'Completed'),
pairs AS (
    SELECT x.anime_id, y.anime_id AS other_id, count(*) AS shared_users
    FROM done x JOIN done y ON x.user_id = y.user_id AND x.anime_id <> y.anime_id
    GROUP BY x.anime_id, y.anime_id
)
SELECT anime_id, rank, other_id, shared_users FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY anime_id ORDER BY shared_users DESC, other_id) AS INTEGER) AS rank
    FROM pairs)
WHERE rank <= 10
