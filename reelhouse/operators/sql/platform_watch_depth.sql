SELECT coalesce(v.platform, 'Unknown') AS platform, v.is_mobile, count(*) AS visitor_days,
  avg(e.watched_percent) AS mean_watched_percent, avg(e.max_watched_percent) AS mean_max_watched_percent
FROM fact_media_engagement e JOIN dim_visitor v ON v.visitor_id = e.visitor_id GROUP BY ALL
