"""Order jobs: CSV ingestion, currency conversion and revenue aggregation."""
