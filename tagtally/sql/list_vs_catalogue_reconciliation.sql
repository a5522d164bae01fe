-- uses: catalogue, list_state
SELECT c.item_id, c.watching - t.watching AS watching_diff, c.completed - t.completed AS completed_diff,
       c.on_hold - t.on_hold AS on_hold_diff, c.dropped - t.dropped AS dropped_diff,
       c.plan_to_watch - t.plan_to_watch AS plan_to_watch_diff,
       CAST(list_sum(c.votes) AS BIGINT) - t.n_scored AS votes_diff
FROM current_catalogue c JOIN title_counts t ON t.anime_id = c.item_id
