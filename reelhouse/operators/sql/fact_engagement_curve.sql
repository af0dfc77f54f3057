SELECT * FROM fact_engagement_curve
