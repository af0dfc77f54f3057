SELECT * FROM daily_audience
