SELECT * FROM fact_media_daily
