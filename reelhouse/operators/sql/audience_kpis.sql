SELECT count(*) AS visitors, count(DISTINCT country) AS countries, avg(CAST(is_mobile AS DOUBLE)) AS mobile_share
FROM dim_visitor
