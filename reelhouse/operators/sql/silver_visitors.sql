SELECT * FROM silver_visitors
