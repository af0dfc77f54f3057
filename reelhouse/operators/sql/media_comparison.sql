, win AS (SELECT greatest(min(date), CAST(max(date) - INTERVAL 180 DAY AS DATE)) AS s, max(date) AS e FROM fact_media_daily),
t AS (SELECT f.media_id, sum(load_count) AS loads, sum(play_count) AS plays, sum(hours_watched) AS hours, sum(unique_visitors) AS visitors
  FROM fact_media_daily f, win WHERE f.date BETWEEN win.s AND win.e GROUP BY 1)
SELECT t.media_id, m.title, m.duration_seconds / 60 AS duration_minutes, t.loads, t.plays,
  CASE WHEN t.loads > 0 THEN t.plays / t.loads END AS play_rate, t.hours, CAST(t.visitors AS BIGINT) AS visitors
FROM t LEFT JOIN dim_media m USING (media_id)
