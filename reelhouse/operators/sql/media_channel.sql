SELECT title, CASE WHEN contains(lower(title), 'youtube') THEN 'YouTube'
  WHEN contains(lower(title), 'facebook') THEN 'Facebook' ELSE 'Unknown' END AS channel
FROM (SELECT DISTINCT name AS title FROM media_pulls)
