-- uses: catalogue
WITH h AS (SELECT tag, [sum(votes[1]), sum(votes[2]), sum(votes[3]), sum(votes[4]), sum(votes[5]), sum(votes[6]), sum(votes[7]), sum(votes[8]), sum(votes[9]), sum(votes[10])] AS v FROM occurrences WHERE tag <> 'Unknown' GROUP BY tag)
SELECT tag, CAST(list_sum(v) AS BIGINT) AS total_votes, CAST(coalesce(list_position(list_transform(range(1, 11), lambda i: 2 * list_sum(v[1:i]) > list_sum(v)), true) - 1, 0) AS INTEGER) AS median FROM h
