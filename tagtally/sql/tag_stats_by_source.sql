-- uses: catalogue
SELECT source, tag, count(*) AS n_items,
           CAST(CASE WHEN sum(views) >= 0 THEN sum(views) // count(*) ELSE -((-(sum(views)) + count(*) - 1) // count(*)) END AS BIGINT) AS avg_views,
           CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS avg_score
FROM occurrences WHERE tag <> 'Unknown' GROUP BY source, tag
