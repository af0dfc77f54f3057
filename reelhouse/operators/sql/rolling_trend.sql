, win AS (SELECT greatest(min(date), CAST(max(date) - INTERVAL 180 DAY AS DATE)) AS s, max(date) AS e FROM fact_media_daily),
r AS (SELECT f.* FROM fact_media_daily f, win WHERE f.date BETWEEN win.s AND win.e)
SELECT media_id, date, load_count, play_count,
  avg(load_count) OVER (PARTITION BY media_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS loads_rolling,
  avg(play_count) OVER (PARTITION BY media_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS plays_rolling
FROM r
