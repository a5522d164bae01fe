-- uses: catalogue
SELECT c.item_id, c.name, CAST(c.score AS DOUBLE) AS score, m.median,
       (CAST(m.median AS DOUBLE) * (watching + completed + on_hold + plan_to_watch)) / nullif(watching + completed + on_hold + plan_to_watch + dropped, 0) AS retention_score,
       watching + completed + on_hold + dropped AS views,
       CASE WHEN coalesce(episodes, 0) >= 61 THEN 4 WHEN coalesce(episodes, 0) >= 29 THEN 3
            WHEN coalesce(episodes, 0) >= 16 THEN 2 WHEN coalesce(episodes, 0) >= 7 THEN 1 ELSE 0 END AS bucket
FROM current_catalogue c JOIN medians m USING (item_id)
