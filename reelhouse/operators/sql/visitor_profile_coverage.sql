SELECT (SELECT count(*) FROM dim_visitor) AS tracked_visitors,
  (SELECT count(*) FROM dim_visitor WHERE visitor_id IN (SELECT visitor_key FROM silver_visitors)) AS with_profile,
  (SELECT count(*) FROM dim_visitor WHERE visitor_id NOT IN (SELECT visitor_key FROM silver_visitors)) AS without_profile,
  (SELECT count(*) FROM silver_visitors) AS profiles,
  (SELECT count(*) FROM silver_visitors WHERE visitor_key NOT IN (SELECT visitor_id FROM dim_visitor)) AS profiles_untracked
