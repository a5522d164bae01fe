SELECT anime_id, crawled_at,
       replace(replace(replace(name, ';', '!'), ',', '/'), '"', '') AS name,
       replace(replace(replace(genres, ';', '!'), ',', '/'), '"', '') AS genres
FROM (SELECT DISTINCT * FROM title_rows WHERE anime_id IS DISTINCT FROM 'anime_id')
