, win AS (SELECT greatest(min(date), CAST(max(date) - INTERVAL 180 DAY AS DATE)) AS s, max(date) AS e FROM fact_media_daily),
r AS (SELECT * FROM fact_media_daily, win WHERE date BETWEEN win.s AND win.e)
SELECT CAST(coalesce(sum(load_count), 0) AS BIGINT) AS loads, CAST(coalesce(sum(play_count), 0) AS BIGINT) AS plays,
  coalesce(sum(play_count), 0) / greatest(coalesce(sum(load_count), 0), 1) AS play_rate,
  CAST(coalesce(sum(hours_watched), 0) AS DOUBLE) AS hours_watched FROM r
