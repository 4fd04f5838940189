"""Jobs that process a feed of `CODE|TIMESTAMP` lines."""
