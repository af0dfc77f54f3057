SELECT e.media_id, coalesce(v.country, 'Unknown') AS country, count(DISTINCT e.visitor_id) AS visitors,
  sum(e.play_count) AS plays, count(*) AS visitor_days
FROM fact_media_engagement e JOIN dim_visitor v ON v.visitor_id = e.visitor_id GROUP BY ALL
