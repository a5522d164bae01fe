-- uses: catalogue, history
WITH ratings AS (SELECT DISTINCT * FROM title_ratings),
firsts AS (SELECT item_id, min(valid_from) AS first_from FROM history GROUP BY item_id)
SELECT r.user_id, r.anime_id, r.rated_at, CASE WHEN r.score BETWEEN 1 AND 10 THEN r.score END AS score,
       h.name, h.source, h.tags, h.episodes, h.valid_from, coalesce(h.valid_from <= r.rated_at, false) AS known_then
FROM ratings r
LEFT JOIN firsts f ON f.item_id = r.anime_id
LEFT JOIN history h ON h.item_id = r.anime_id AND h.valid_from <= greatest(r.rated_at, f.first_from)
                   AND (h.valid_to IS NULL OR greatest(r.rated_at, f.first_from) < h.valid_to)
