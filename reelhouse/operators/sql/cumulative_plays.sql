SELECT c.media_id, c.snapshot_date, c.play_count, m.title
FROM fact_media_cumulative c LEFT JOIN dim_media m ON m.media_id = c.media_id
