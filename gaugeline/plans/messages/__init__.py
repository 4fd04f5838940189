"""Jobs that consume a topic of JSON messages."""
