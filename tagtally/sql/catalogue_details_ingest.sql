WITH rows_in AS (
    SELECT *, TRY_CAST(regexp_extract(anime_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS item_id, struct_pack(c := crawled_at, d := drop_file) AS o
    FROM title_rows
),
texts AS (
    SELECT item_id,
           nullif(nullif(trim(arg_max(media_type, o) FILTER (WHERE media_type IS NOT NULL)), 'Unknown'), '') AS media_type,
           nullif(nullif(trim(arg_max(rating, o) FILTER (WHERE rating IS NOT NULL)), 'Unknown'), '') AS rating,
           string_split(trim(arg_max(aired, o) FILTER (WHERE aired IS NOT NULL)), ' to ') AS aired,
           trim(arg_max(premiered, o) FILTER (WHERE premiered IS NOT NULL)) AS premiered,
           trim(arg_max(duration, o) FILTER (WHERE duration IS NOT NULL)) AS duration,
           nullif(nullif(trim(arg_max(producers, o) FILTER (WHERE producers IS NOT NULL)), 'Unknown'), '') AS producers,
           nullif(nullif(trim(arg_max(licensors, o) FILTER (WHERE licensors IS NOT NULL)), 'Unknown'), '') AS licensors,
           nullif(nullif(trim(arg_max(studios, o) FILTER (WHERE studios IS NOT NULL)), 'Unknown'), '') AS studios,
           TRY_CAST(trunc(TRY_CAST(trim(arg_max(ranked, o) FILTER (WHERE ranked IS NOT NULL)) AS DECIMAL(30,5))) AS BIGINT) AS ranked,
           TRY_CAST(trunc(TRY_CAST(trim(arg_max(popularity, o) FILTER (WHERE popularity IS NOT NULL)) AS DECIMAL(30,5))) AS BIGINT) AS popularity,
           TRY_CAST(trunc(TRY_CAST(trim(arg_max(members, o) FILTER (WHERE members IS NOT NULL)) AS DECIMAL(30,5))) AS BIGINT) AS members,
           TRY_CAST(trunc(TRY_CAST(trim(arg_max(favorites, o) FILTER (WHERE favorites IS NOT NULL)) AS DECIMAL(30,5))) AS BIGINT) AS favorites
    FROM rows_in WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id, media_type, rating,
       CAST(try_strptime(aired[1], '%b %-d, %Y') AS DATE) AS aired_from, CAST(try_strptime(aired[len(aired)], '%b %-d, %Y') AS DATE) AS aired_to,
       CASE WHEN premiered <> 'Unknown' THEN string_split(premiered, ' ')[1] END AS season,
       CASE WHEN premiered <> 'Unknown' THEN CAST(string_split(premiered, ' ')[2] AS INTEGER) END AS premiere_year,
       CASE WHEN duration LIKE '%hr.%' OR duration LIKE '%min.%' THEN
            60 * coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+) hr', 1) AS INTEGER), 0)
            + coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+) min', 1) AS INTEGER), 0) END AS minutes,
       coalesce(string_split(replace(producers, ', Ltd.', '@Ltd.'), ', ').list_transform(lambda x: replace(x, '@Ltd.', ', Ltd.')), []) AS producers,
       coalesce(string_split(replace(licensors, ', Ltd.', '@Ltd.'), ', ').list_transform(lambda x: replace(x, '@Ltd.', ', Ltd.')), []) AS licensors,
       coalesce(string_split(replace(studios, ', Ltd.', '@Ltd.'), ', ').list_transform(lambda x: replace(x, '@Ltd.', ', Ltd.')), []) AS studios,
       ranked, popularity, members, favorites
FROM texts
