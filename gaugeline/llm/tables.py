"""Corpus table schemas and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from gaugeline.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")


def is_held_out() -> Column:
    """Return true for the third of ids held out for model evaluation, and false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
