-- uses: catalogue
WITH matrix AS (
    SELECT p.pv AS "pivot", o.tag, count(*) AS n_items,
           CAST(CASE WHEN sum(o.views) >= 0 THEN sum(o.views) // count(*) ELSE -((-(sum(o.views)) + count(*) - 1) // count(*)) END AS BIGINT) AS avg_views,
           CAST(sum(o.score) AS DOUBLE) / nullif(count(o.score), 0) AS avg_score
    FROM occurrences o, unnest(list_distinct(list_filter(o.tags, lambda t: t <> 'Unknown'))) AS p(pv)
    WHERE o.tag <> 'Unknown' AND o.tag <> p.pv
    GROUP BY p.pv, o.tag HAVING count(o.score) > 0
)
SELECT * FROM matrix
