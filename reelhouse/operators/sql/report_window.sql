SELECT (SELECT max(snapshot_date) FROM fact_media_cumulative) AS as_of_date, min(date) AS first_date, max(date) AS last_date,
  greatest(min(date), CAST(max(date) - INTERVAL 180 DAY AS DATE)) AS default_start
FROM fact_media_daily
