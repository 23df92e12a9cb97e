"""Jobs: the medallion pipeline, analytics, data quality, table versions and the propensity model."""
