"""Alerts for threshold breaches, temperature jumps and inactive sensors, plus alert triage."""
