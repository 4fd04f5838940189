"""Aggregates over time windows."""
