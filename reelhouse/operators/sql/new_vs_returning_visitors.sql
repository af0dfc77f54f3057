SELECT e.media_id, e.date, count(*) AS visitors,
  count(*) FILTER (WHERE CAST(a.first_seen_at AS DATE) = e.date) AS new_visitors,
  count(*) - count(*) FILTER (WHERE CAST(a.first_seen_at AS DATE) = e.date) AS returning_visitors
FROM fact_media_engagement e LEFT JOIN activity a ON a.visitor_key = e.visitor_id WHERE e.date IS NOT NULL GROUP BY ALL
