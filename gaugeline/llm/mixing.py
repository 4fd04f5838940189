"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only native Spark.

Each source gets a word budget and is first repeated for as many full epochs as the budget allows.
The remainder is sampled without replacement: every document gets an exponential key divided by its
quality, and documents are selected in key order until their sizes fill the remaining budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.functions.columns import is_finite
from gaugeline.llm.documents import (
    SYMBOL_PATTERN,
    pack_row,
    text_hash,
    unpack_row,
    sanitized_text,
    words,
)
from gaugeline.operators.lookups import lookup_join
from gaugeline.scratch import stored
from gaugeline.session import materialize, get_shuffle_partitions

# Adds a `weight` to a table that has one row per `source`, with its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]

# Null, non-finite or lower qualities are set to this value, so that every document can be sampled.
MIN_QUALITY = 1e-6


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function assigning `weights` round-robin in source code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        position_cols = {
            "part": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
        ordered = materialize(
            sources.sort(asc_nulls_last("source")).withColumns(position_cols)
        )
        partitions = ordered.groupBy("part").agg(
            count("*").alias("rows"), F.min("place").alias("top")
        )
        preceding_rows = F.sum("rows").over(Window.orderBy("part")) - col("rows")
        offsets = broadcast(
            partitions.select("part", (preceding_rows - col("top")).alias("shift"))
        )
        weight_index = ((col("place") + col("shift")) % len(weights)).cast("int")
        weight = lit([float(w) for w in weights])[weight_index]
        return ordered.join(offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def with_mixing_features(docs: DataFrame) -> DataFrame:
    """Add each document's `size` in words, its `text_hash`, and a `quality` from 0.05 to 1.

    Symbols and repeated words lower the quality. Repetition is measured by Herdan's ratio, which
    avoids penalizing long texts.
    """
    text = sanitized_text()
    packed = pack_row(
        docs,
        words=words(text),
        symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
        text_hash=text_hash(),
    )
    size = F.size("words").cast("long")
    herdan_ratio = try_divide(log1p(F.size(array_distinct("words"))), log1p(size))
    quality = greatest(
        herdan_ratio * try_divide(size, size + 10 * col("symbols")), lit(0.05)
    )
    return unpack_row(packed, size.alias("size"), "text_hash", quality.alias("quality"))


def compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`: its share, by `weight`, of `total_share` times the total size.

    Targets are capped at `max_epochs` times `source_size`, and the excess is redistributed until
    none exceeds its cap. A source with a null or non-positive weight gets a target of zero.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    allocation, prev_num_capped = lit(0.0), None
    while True:
        is_capped = allocation >= cap
        num_capped, remaining_budget, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_num_capped is not None and num_capped <= prev_num_capped
        ):
            return sources.withColumn("target", least(allocation, cap))
        allocation = weight * remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    total_share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, and its `source_size` and `target`.

    The input needs `doc_id`, `source` and the columns from `with_mixing_features`. Documents are
    never split, so a source misses its target by at most half a document. Null is treated as a
    regular source, and a source without words gets no copies. Duplicate rows are sampled
    consecutively. The result is deterministic for given rows and `seed`, whatever the partitioning.
    """
    rows = pack_row(
        docs,
        origin=struct(col("source").cast("string").alias("source")),
        size=greatest(col("size").cast("long"), lit(0)),
        key=_exponential_key(seed),
    )
    # The density of the log keys is below 1/e for any quality distribution, so each slice
    # holds less than one partition's share of its source.
    slice_id = floor(log("key") * get_shuffle_partitions(docs.sparkSession))
    rows = materialize(rows.withColumn("slice", slice_id))
    slice_sizes = materialize(
        rows.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    )
    source_sizes = slice_sizes.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = compute_source_targets(
        materialize(weight_fn(source_sizes)), total_share, max_epochs
    )

    with_cutoffs = lookup_join(
        rows,
        stored(_find_budget_cutoffs(slice_sizes, targets)),
        ["origin"],
        spread_by=["key"],
    )
    # Slices before the budget cutoff are selected in full, so only the boundary slice is sorted.
    non_boundary = with_cutoffs.where("slice != last_slice").withColumn(
        "drawn", expr("slice < last_slice")
    )
    key_window = Window.partitionBy("origin").orderBy("key", "size")
    running_size = F.sum("size").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    boundary = with_cutoffs.where("slice = last_slice").withColumn(
        "drawn", running_size - col("size") / 2 < col("room")
    )
    copies = col("epochs") + col("drawn").cast("long")
    return unpack_row(
        non_boundary.unionByName(boundary),
        "source_size",
        "target",
        copies.alias("copies"),
    )


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Repeat each document in a plan `copies` times, numbering the copies by `epoch` from 1."""
    selected = plan.where("copies > 0")
    return selected.withColumn("epoch", explode(sequence(lit(1), col("copies"))))


def _exponential_key(seed: int) -> Column:
    """Return an exponential variate with rate `quality`, deterministic per document and seed."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 12)
    quality = greatest(when(is_finite("quality"), col("quality")), lit(MIN_QUALITY))
    return -log((bits + 0.5) / 2.0**52) / quality


def _find_budget_cutoffs(slice_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full `epochs`, boundary slice and budget for that slice (`room`)."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budgets = targets.select(
        struct("source").alias("origin"),
        "source_size",
        "target",
        epochs.alias("epochs"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("slice")
    ) - col("size")
    remaining_budget = (
        col("target") - col("epochs") * col("source_size") - preceding_size
    )
    slice_budgets = slice_sizes.join(budgets, "origin").withColumn(
        "room", remaining_budget
    )
    # Rounding may leave the first slice with a slightly negative budget.
    return (
        slice_budgets.where("room > -0.5")
        .groupBy(*budgets.columns)
        .agg(F.max("slice").alias("last_slice"), F.min("room").alias("room"))
    )
