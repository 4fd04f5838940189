"""Training corpus preparation: filtering, deduplication, mixing, tokenization and search.

Text operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- Each input row produces one output row, and empty input produces empty output.
- Ids may be null or duplicated. Rows with the same id and text get the same result.
- Other columns pass through unchanged, except that an output column replaces an input column of
  the same name.
"""
