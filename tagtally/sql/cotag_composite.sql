-- uses: catalogue
WITH cot AS (
    SELECT tag, count(*) AS n_items,
           CAST(CASE WHEN sum(views) >= 0 THEN sum(views) // count(*) ELSE -((-(sum(views)) + count(*) - 1) // count(*)) END AS BIGINT) AS avg_views,
           CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS avg_score
    FROM occurrences WHERE list_contains(tags, 'Comedy') AND tag <> 'Unknown' AND tag <> 'Comedy'
    GROUP BY tag HAVING count(score) > 0
)
SELECT tag, CAST(n_items AS DOUBLE) / (SELECT max(n_items) FROM cot) * 10 + CAST(avg_views AS DOUBLE) / nullif((SELECT max(avg_views) FROM cot), 0) * 10 + avg_score AS composite FROM cot
