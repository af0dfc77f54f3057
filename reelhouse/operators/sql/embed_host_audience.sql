SELECT media_id, CASE WHEN contains(embed_url, '://') THEN lower(regexp_extract(embed_url, '://([^/?#:]*)', 1)) END AS host,
  count(*) AS events, count(DISTINCT visitor_key) AS visitors, avg(percent_viewed * 100) AS mean_percent_viewed
FROM tracked GROUP BY ALL
