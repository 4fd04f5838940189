"""Data quality metrics for the readings feed: lateness, completeness and volume."""
