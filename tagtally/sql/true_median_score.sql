-- uses: catalogue
SELECT item_id, CAST(list_sum(votes) AS BIGINT) AS total_votes,
       CAST(CASE WHEN list_sum(votes) > 0 THEN coalesce(list_position(list_transform(range(1, 11), lambda i: 2 * list_sum(votes[1:i]) > list_sum(votes)), true) - 1, 0) + 1 END AS INTEGER) AS median_score
FROM current_catalogue
