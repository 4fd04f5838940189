"""Tag-based row routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_overlap, coalesce, explode, lit, when


def split_tags(
    df: DataFrame,
    cases: Sequence[tuple[Column, Sequence[str]]],
    otherwise: Sequence[str],
) -> DataFrame:
    """Add a `tags` column from the first matching case, defaulting to `otherwise`."""
    case_exprs = (when(condition, _tag_array(tags)) for condition, tags in cases)
    return df.withColumn("tags", coalesce(*case_exprs, _tag_array(otherwise)))


def select_tags(df: DataFrame, *tags: str) -> DataFrame:
    """Filter to rows that have any of `tags`. A row matching several tags is returned once."""
    return df.where(_has_any_tag(tags))


def fan_out(df: DataFrame, selections: Mapping[str, Sequence[str]]) -> DataFrame:
    """Apply several named tag filters in one pass, emitting each row once per matching `selection`."""
    matches = [when(_has_any_tag(tags), lit(name)) for name, tags in selections.items()]
    exploded_df = df.withColumn(
        "selection", explode(array(*matches).cast("array<string>"))
    )
    return exploded_df.where("selection IS NOT NULL")


def _has_any_tag(tags: Sequence[str]) -> Column:
    return arrays_overlap("tags", _tag_array(tags))


def _tag_array(tags: Sequence[str]) -> Column:
    return lit(list(tags)).cast("array<string>")
