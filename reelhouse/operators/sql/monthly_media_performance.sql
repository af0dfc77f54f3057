SELECT m.title, m.channel, c.year, c.month, sum(f.load_count) AS loads, sum(f.play_count) AS plays,
  CASE WHEN sum(f.load_count) > 0 THEN sum(f.play_count) / sum(f.load_count) END AS play_rate,
  sum(f.hours_watched) AS hours_watched
FROM fact_media_daily f JOIN dim_media m ON m.media_id = f.media_id JOIN calendar c ON c.date_key = f.date_key
GROUP BY ALL ORDER BY m.title, c.year, c.month
