, fm AS (SELECT media_id FROM fact_media_daily UNION SELECT media_id FROM fact_media_engagement
  UNION SELECT media_id FROM fact_media_cumulative UNION SELECT media_id FROM fact_engagement_curve),
c AS (
  SELECT 'fact_media_in_dim_media' AS "check", 0 AS expected,
    (SELECT count(*) FROM fm WHERE media_id IS NOT NULL AND media_id NOT IN (SELECT media_id FROM dim_media WHERE media_id IS NOT NULL)) AS actual
  UNION ALL SELECT 'fact_visitors_vs_dim_visitor', (SELECT count(*) FROM dim_visitor),
    (SELECT count(DISTINCT visitor_id) FROM fact_media_engagement))
SELECT "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, expected = actual AS ok FROM c
