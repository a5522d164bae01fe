-- uses: catalogue
WITH ts AS (
    SELECT tag, count(*) AS n_items,
           CAST(CASE WHEN sum(views) >= 0 THEN sum(views) // count(*) ELSE -((-(sum(views)) + count(*) - 1) // count(*)) END AS BIGINT) AS avg_views,
           CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS avg_score
    FROM occurrences WHERE tag <> 'Unknown' GROUP BY tag
)
SELECT tag, CAST(n_items AS DOUBLE) / (SELECT max(n_items) FROM ts) * 10 + CAST(avg_views AS DOUBLE) / nullif((SELECT max(avg_views) FROM ts), 0) * 10 + avg_score AS composite FROM ts
