SELECT * FROM silver_media
