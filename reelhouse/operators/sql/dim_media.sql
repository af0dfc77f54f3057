SELECT * FROM dim_media
