SELECT * FROM fact_media_cumulative
