"""Generic DataFrame operators for keyed, ordered data, parameterized by column name."""
