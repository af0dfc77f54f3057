SELECT media_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days_present,
  (max(date) - min(date)) + 1 - count(*) AS missing_days
FROM silver_stats_daily GROUP BY media_id
