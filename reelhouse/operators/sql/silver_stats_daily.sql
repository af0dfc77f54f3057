SELECT * FROM silver_stats_daily
