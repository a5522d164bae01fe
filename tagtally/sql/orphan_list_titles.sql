-- uses: catalogue
SELECT anime_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM list_entries
WHERE anime_id NOT IN (SELECT item_id FROM catalogue WHERE item_id IS NOT NULL)
GROUP BY anime_id
