"""Sinks for plain outputs, write-once directories and atomically updated tables."""
