, r AS (SELECT * FROM fact_engagement_curve WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_engagement_curve)
  QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY position NULLS LAST) = 1)
SELECT r.media_id, m.title, r.overall_engagement FROM r LEFT JOIN dim_media m ON m.media_id = r.media_id
