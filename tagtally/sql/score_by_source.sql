-- uses: catalogue
SELECT source, count(*) AS n_items, CAST(sum(score) AS DOUBLE) / count(*) AS mean_score
FROM current_catalogue WHERE score <> 0 GROUP BY source
