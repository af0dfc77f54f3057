SELECT media_id, count(*) AS events, count(DISTINCT visitor_key) AS visitors, min(received_at) AS first_at, max(received_at) AS last_at
FROM silver_events WHERE media_id IS NULL OR media_id NOT IN (SELECT media_id FROM silver_media WHERE media_id IS NOT NULL)
GROUP BY media_id
