-- uses: catalogue, list_state
SELECT t.tag, count(*) AS n_titles, sum(n_entries) AS n_entries, sum(tc.completed) AS completed,
       sum(tc.dropped) AS dropped,
       CAST(sum(list_sum(list_transform(tc.votes, lambda v, i: v * i))) AS DOUBLE) / nullif(sum(tc.n_scored), 0) AS mean_score
FROM title_counts tc JOIN current_catalogue c ON c.item_id = tc.anime_id,
     unnest(list_distinct(list_filter(c.tags, lambda x: x <> 'Unknown'))) AS t(tag)
GROUP BY t.tag
