, est AS (SELECT media_id, date, sum(total_watch_time_seconds) / 3600 AS estimated_hours FROM fact_media_engagement
  WHERE date IS NOT NULL GROUP BY ALL)
SELECT f.media_id, f.date, f.hours_watched AS reported_hours, est.estimated_hours,
  CASE WHEN f.hours_watched <> 0 THEN est.estimated_hours / f.hours_watched END AS ratio
FROM fact_media_daily f LEFT JOIN est ON est.media_id = f.media_id AND est.date = f.date WHERE f.event_count > 0
