"""Jump rules and danger thresholds used for alerting."""
