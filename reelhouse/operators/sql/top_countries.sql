SELECT CAST(row_number() OVER (ORDER BY visitors DESC, country) AS INTEGER) AS rank, country, visitors
FROM (SELECT coalesce(country, 'Unknown') AS country, count(*) AS visitors FROM dim_visitor GROUP BY 1)
ORDER BY visitors DESC, country LIMIT 10
