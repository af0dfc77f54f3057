SELECT * FROM silver_engagement_curve
