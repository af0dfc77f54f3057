SELECT event_key, media_id, visitor_key, received_at, percent_viewed, country, platform, is_mobile, embed_url FROM tracked
