SELECT drop_file,
       TRY_CAST(strptime(regexp_extract(drop_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '%Y/%m/%d') AS DATE) AS drop_date,
       count(*) AS n_rows,
       count(*) FILTER (WHERE anime_id = 'anime_id') AS header_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_rows d WHERE d.drop_file = r.drop_file)) AS repeat_rows,
       count(*) FILTER (WHERE anime_id <> 'anime_id' AND CAST(timezone('UTC', crawled_at) AS DATE)
                        < TRY_CAST(strptime(regexp_extract(drop_file, '([0-9]{4}/[0-9]{2}/[0-9]{2})', 1), '%Y/%m/%d') AS DATE)) AS late_rows,
       count(DISTINCT anime_id) FILTER (WHERE anime_id <> 'anime_id') AS n_titles
FROM title_rows r GROUP BY drop_file
