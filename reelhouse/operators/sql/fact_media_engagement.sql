SELECT * FROM fact_media_engagement
