"""Usage examples for the operators that run user-defined functions."""
