SELECT update_id, count(*) AS deliveries, count(DISTINCT received_at) AS distinct_received,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (user_id, anime_id, status, score, episodes_seen, client, updated_at)) = 1 AS same_content
FROM list_entries GROUP BY update_id HAVING count(*) > 1
