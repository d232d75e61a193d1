"""Data quality checks for issues in deliveries, loaded lines and master data that distort reports."""
