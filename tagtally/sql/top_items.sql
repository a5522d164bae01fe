-- uses: catalogue
SELECT CAST(row_number() OVER (ORDER BY c.score DESC NULLS LAST, c.item_id) AS INTEGER) AS rank,
       c.item_id, c.name, CAST(c.score AS DOUBLE) AS score, m.median,
       (CAST(m.median AS DOUBLE) * (watching + completed + on_hold + plan_to_watch)) / nullif(watching + completed + on_hold + plan_to_watch + dropped, 0) AS retention_score
FROM current_catalogue c JOIN medians m USING (item_id)
WHERE c.completed > 10
ORDER BY rank LIMIT 10
