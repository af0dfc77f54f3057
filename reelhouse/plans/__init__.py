"""Jobs that maintain stored tables: silver folds, gold builds, the daily refresh."""
