SELECT CAST(dayofweek(received_at) + 1 AS INTEGER) AS day_of_week, strftime(received_at, '%A') AS day_name,
  CAST(hour(received_at) AS INTEGER) AS hour, count(*) AS events, count(DISTINCT visitor_key) AS visitors,
  avg(percent_viewed * 100) AS mean_percent_viewed
FROM tracked WHERE received_at IS NOT NULL GROUP BY ALL
