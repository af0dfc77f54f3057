SELECT CAST(row_number() OVER (ORDER BY visitors DESC, platform) AS INTEGER) AS rank, platform, visitors
FROM (SELECT coalesce(platform, 'Unknown') AS platform, count(*) AS visitors FROM dim_visitor GROUP BY 1)
ORDER BY visitors DESC, platform LIMIT 8
