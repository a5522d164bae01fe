-- uses: catalogue
SELECT source, rank, item_id, name, score FROM (
    SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC NULLS LAST, item_id) AS INTEGER) AS rank,
           item_id, name, CAST(score AS DOUBLE) AS score
    FROM current_catalogue WHERE completed > 10)
WHERE rank <= 10
