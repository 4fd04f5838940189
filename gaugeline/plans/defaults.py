"""Defaults shared by several named queries. The underlying functions also accept other values."""

from gaugeline.functions.time import epoch_ms

# Train/test cutoff: earlier rows are for training and warm starts, later ones for testing.
HISTORY_END_MS = epoch_ms("2024-03-06T00:00:00Z")
