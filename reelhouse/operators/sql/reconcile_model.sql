, c AS (
  SELECT 'events_vs_engagement_plays' AS "check", (SELECT count(*) FROM tracked) AS expected,
    (SELECT coalesce(sum(play_count), 0) FROM fact_media_engagement) AS actual
  UNION ALL SELECT 'daily_plays_silver_vs_gold', (SELECT coalesce(sum(play_count), 0) FROM silver_stats_daily),
    (SELECT coalesce(sum(play_count), 0) FROM fact_media_daily)
  UNION ALL SELECT 'tracked_visitors_vs_dim_visitor', (SELECT count(DISTINCT visitor_key) FROM tracked), (SELECT count(*) FROM dim_visitor)
  UNION ALL SELECT 'media_days_silver_vs_gold', (SELECT count(*) FROM silver_stats_daily), (SELECT count(*) FROM fact_media_daily))
SELECT "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, expected = actual AS ok FROM c
