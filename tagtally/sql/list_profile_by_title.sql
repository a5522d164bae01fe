-- uses: catalogue, list_state
SELECT t.anime_id, c.name, t.n_entries, coalesce(list_position(list_transform(range(1, 11), lambda i: 2 * list_sum(t.votes[1:i]) > list_sum(t.votes)), true) - 1, 0) AS median,
       (CAST(coalesce(list_position(list_transform(range(1, 11), lambda i: 2 * list_sum(t.votes[1:i]) > list_sum(t.votes)), true) - 1, 0) AS DOUBLE) * (t.watching + t.completed + t.on_hold + t.plan_to_watch))
         / nullif(t.watching + t.completed + t.on_hold + t.plan_to_watch + t.dropped, 0) AS retention_score
FROM title_counts t LEFT JOIN current_catalogue c ON c.item_id = t.anime_id
