"""Baselines, limits and models learned from stored readings."""
