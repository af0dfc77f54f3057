SELECT * FROM silver_stats_snapshot
