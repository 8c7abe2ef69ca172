"""Analytics and data quality reports."""
