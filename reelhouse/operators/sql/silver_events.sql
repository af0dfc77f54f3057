SELECT * FROM silver_events
