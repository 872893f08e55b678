"""Call-tracking data on Spark: feed loading, dimension upkeep, ERP linking and reports."""
