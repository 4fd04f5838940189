"""Running aggregates that are updated with each reading."""
