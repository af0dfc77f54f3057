, r AS (SELECT * FROM fact_engagement_curve WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_engagement_curve))
SELECT r.media_id, r.snapshot_date, r.position,
  r.position / greatest(count(*) OVER (PARTITION BY r.media_id) - 1, 1) * 100 AS x_percent, r.engagement, r.rewatch, m.title
FROM r LEFT JOIN dim_media m ON m.media_id = r.media_id
