"""Exact and near-duplicate line removal, based on edit distance.

The similarity join is Pass-Join (Li et al., VLDB 2012). A line is split into `max_edits + 1`
segments, so at least one is unchanged after `max_edits` edits. Segments are indexed by line length
and segment number, and each line probes the indexes of nearby lengths with only the substrings that
could match such a segment. Lines that share an index entry are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeline.functions.columns import optimization_barrier
from gaugeline.llm.arrays import pairs_in_runs
from gaugeline.llm.buckets import (
    map_buckets,
    drop_singleton_buckets,
    split_oversized_buckets,
)
from gaugeline.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    pack_row_for_rewrite,
    unpack_row,
    sanitized_text,
    join_document_results,
)
from gaugeline.llm.edit_distance import MAX_LIMIT, BandedDistance
from gaugeline.operators.frames import union_all
from gaugeline.operators.lookups import lookup_join
from gaugeline.scratch import Store, scratch_tables
from gaugeline.session import materialize

MAX_EDITS = 2
# Any two very short lines are a few edits apart, so lines below this length only match exactly.
MIN_CHARS = 10
# Buckets with more lines than this are repartitioned on the text that their lines do not share.
# If that does not help, the bucket is verified in tiles of this size.
MAX_BUCKET_SIZE = 2000
MAX_SPLITS = 4
# For bucket sizing, a long line counts once per this many bytes, capped at an eighth of a bucket.
_BYTES_PER_LINE = 4096


class _Probe(NamedTuple):
    """A lookup of one `segment`, offset by `shift`, in lines with `shorter` fewer characters."""

    shorter: int
    segment: int
    shift: int


def distinct_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    *,
    min_chars: int = MIN_CHARS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the first location of each distinct line that contains a word.

    Locations are ordered by `doc_id`, `text_hash` and `line_no`, with null ids last. `copies`
    counts the line's occurrences. `similar_to` is the earliest preceding location, if any, of a
    different line within `max_edits` edits, where both lines have at least `min_chars` code points.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines, matches = _similarity_join(
            docs, max_edits, min_chars, max_bucket, store, only_earliest=True
        )
        earliest = matches.groupBy("line_id").agg(F.min("earlier").alias("earlier"))
        similar_to = col("earlier").dropFields("unnamed").alias("similar_to")
        result = lines.join(earliest, "line_id", "left").select(
            "place.*", "copies", similar_to
        )
        return materialize(result.drop("unnamed"))


def find_similar_line_pairs(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    *,
    min_chars: int = MIN_CHARS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the `earlier` and `later` locations of every similar pair of `distinct_lines`."""
    with scratch_tables(docs.sparkSession) as store:
        _, matches = _similarity_join(
            docs, max_edits, min_chars, max_bucket, store, only_earliest=False
        )
        locations = (
            col(name).dropFields("unnamed").alias(name) for name in ("earlier", "later")
        )
        return materialize(matches.select(*locations).distinct())


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    *,
    min_chars: int = MIN_CHARS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove lines from `text` that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on line feeds and compared against the input, as in `distinct_lines`. Lines
    without a word are always kept and not counted. Of a document's `n_lines`, `n_exact` are removed
    as exact duplicates and `n_near` as near duplicates of lines in the documents `near_doc_ids`.
    Rows with the same id and text are one document and are not deduplicated against each other.
    The resulting text may be empty.
    """
    lines = distinct_lines(docs, max_edits, min_chars=min_chars, max_bucket=max_bucket)
    doc_results = lines.groupBy(*DOCUMENT_KEY).agg(
        collect_list(when(col("similar_to").isNull(), col("line_no"))).alias("novel"),
        count("similar_to").alias("n_near"),
        collect_set("similar_to.doc_id").alias("near_doc_ids"),
    )
    rows = join_document_results(pack_row_for_rewrite(docs), doc_results)
    blank_indices = transform(
        "lines", lambda line, i: when(~line.rlike(WORD_PATTERN), i)
    )
    rows = rows.withColumn("lines", split(sanitized_text(), "\n"))
    rows = rows.withColumns(
        {"blank": array_compact(blank_indices), "novel": coalesce("novel", array())}
    )
    retained_lines = transform(
        sort_array(concat("novel", "blank")), lambda i: get("lines", i)
    )
    n_lines = (size("lines") - size("blank")).cast("long")
    n_near = coalesce("n_near", lit(0))
    return unpack_row(
        rows,
        array_join(retained_lines, "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - size("novel") - n_near).alias("n_exact"),
        n_near.alias("n_near"),
        sort_array(coalesce("near_doc_ids", array())).alias("near_doc_ids"),
    )


def _similarity_join(
    docs: DataFrame,
    max_edits: int,
    min_chars: int,
    max_bucket: int,
    store: Store,
    *,
    only_earliest: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines and their matches with earlier similar lines."""
    if not 0 <= max_edits <= MAX_LIMIT:
        raise ValueError(f"max_edits must be from 0 to {MAX_LIMIT}")
    texts = select_keyed_texts(docs)
    lines = store(_build_keyed_lines(texts, max_edits, min_chars))
    entries = store(_find_colliding_entries(lines, "line_id"))
    members = store(_join_line_texts(entries, lines, texts))
    location_type = lines.schema["place"].dataType.simpleString()
    return lines, map_buckets(
        _limit_bucket_sizes(members, max_edits, max_bucket, store),
        lambda batch: _verify_candidates(batch, max_edits, only_earliest),
        f"line_id bigint, later {location_type}, earlier {location_type}",
        order=["probe", "line_id"],
    )


def _select_probes(max_edits: int) -> list[_Probe]:
    """Return the probes for multi-match-aware substring selection.

    The first `max_edits + 1` are the segments themselves. At least one unchanged segment is
    preceded by no more edits than segments, and followed by no more edits than segments.
    """
    probes = [
        _Probe(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe.shorter, abs(probe.shift)))


def _probe_bounds(
    length: Column, max_edits: int
) -> Iterator[tuple[_Probe, Column, Column]]:
    """Yield each probe with its substring's start and stop offsets in a line of this length."""
    for probe in _select_probes(max_edits):
        indexed_length = (length - probe.shorter).cast("long")
        edges = probe.segment, probe.segment + 1
        start, stop = (
            (indexed_length * edge / (max_edits + 1)).cast("int") for edge in edges
        )
        yield probe, start + probe.shift, stop + probe.shift


def _with_probe_keys(
    rows: DataFrame, text: str, scope: Column, max_edits: int, min_chars: int
) -> DataFrame:
    """Add `keys`, the index key of each probe, or null where the probe does not apply."""
    length, keys = col("length"), []
    for probe, start, stop in _probe_bounds(length, max_edits):
        substring = F.substring(text, start + 1, stop - start)
        is_valid = (
            (length - probe.shorter >= min_chars) & (start >= 0) & (stop <= length)
        )
        keys.append(
            when(
                is_valid,
                xxhash64(scope, length - probe.shorter, lit(probe.segment), substring),
            )
        )
    return rows.withColumn("length", F.length(text)).withColumn("keys", array(*keys))


def _build_keyed_lines(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the distinct lines with their keys. Text is joined later for the few that need it."""
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = _with_probe_keys(
        lines.where(col("line").rlike(WORD_PATTERN)),
        "line",
        lit(0),
        max_edits,
        min_chars,
    )
    location = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "line_no")
    # Identify each line by two hashes to avoid collisions even among trillions of lines.
    hashes = xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    by_hash = lines.select(*hashes, "keys", location.alias("place")).groupBy(
        "high", "low"
    )
    return by_hash.agg(
        F.min("place").alias("place"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    ).select(monotonically_increasing_id().alias("line_id"), "place", "copies", "keys")


def _find_colliding_entries(keyed: DataFrame, name: str) -> DataFrame:
    """Return the index entries and probes that share a bucket, with only the row id `name`."""
    entries = keyed.select(name, posexplode("keys").alias("probe", "bucket"))
    return drop_singleton_buckets(entries.where("bucket IS NOT NULL"))


def _join_line_texts(
    entries: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add each entry's `place` and `line`, splitting each referenced document only once."""
    located = entries.join(lines.select("line_id", "place"), "line_id")
    entries_by_doc = located.groupBy("place.doc_id", "place.text_hash").agg(
        collect_list(struct(*located.columns)).alias("wanted")
    )
    rows = join_document_results(texts, entries_by_doc, how="inner")
    rows = rows.select(
        "wanted", optimization_barrier(split("text", "\n")).alias("lines")
    )
    with_text = transform(
        "wanted", lambda e: e.withField("line", get("lines", e.place.line_no))
    )
    return rows.select(inline(with_text)).distinct()


def _limit_bucket_sizes(
    members: DataFrame, max_edits: int, max_bucket: int, store: Store
) -> DataFrame:
    """Rebucket index entries to at most about `max_bucket` lines each, preserving all matches."""
    weight = F.least(
        ceil(octet_length("line") / _BYTES_PER_LINE), lit(-(-max_bucket // 8))
    )
    load = F.sum(weight) / max_bucket
    within_limit, oversized = split_oversized_buckets(
        members.withColumn("rest", col("line")), load > 1, store
    )
    parts, unsplittable = [within_limit], []
    for _ in range(MAX_SPLITS):
        if oversized is None:
            break
        trimmed = _rekey_trimmed_lines(oversized, max_edits, store)
        selective, unselective = _split_by_selectivity(trimmed, max_edits, store)
        unsplittable += [] if unselective is None else [unselective]
        refined = store(_refine_entries(selective, max_edits).select(oversized.columns))
        within_limit, oversized = split_oversized_buckets(refined, load > 1, store)
        parts.append(within_limit)
    parts += [
        _tile_buckets(rows, ceil(2 * load))
        for rows in (*unsplittable, oversized)
        if rows is not None
    ]
    return union_all(*(part.select(members.columns) for part in parts))


def _rekey_trimmed_lines(
    oversized: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Strip each bucket's shared segment, prefix and suffix, and rekey lines on the remainder.

    Removing a segment that the edits leave unchanged preserves similarity. For templated lines,
    only the variable part remains.
    """
    bounds = [
        array(start, stop)
        for _, start, stop in _probe_bounds(F.length("rest"), max_edits)
    ]
    start, stop = (array(*bounds)[col("probe")][side] for side in (0, 1))
    rows = oversized.withColumn(
        "rest", overlay("rest", lit(""), start + 1, stop - start)
    )
    remainder = col("rest")
    reversed_remainder = reverse("rest")
    prefix = _common_prefix_length(F.min(remainder), F.max(remainder))
    suffix = _common_prefix_length(F.min(reversed_remainder), F.max(reversed_remainder))
    suffix = F.least(suffix, F.min(F.length(remainder)) - prefix)
    affix_lengths = store(
        rows.groupBy("bucket").agg(prefix.alias("prefix"), suffix.alias("suffix"))
    )
    trimmed_text = expr("substring(rest, prefix + 1, length(rest) - prefix - suffix)")
    rows = lookup_join(
        rows, affix_lengths, ["bucket"], spread_by=["line_id"]
    ).withColumn("rest", trimmed_text)
    rows = _with_probe_keys(rows, "rest", col("bucket"), max_edits, 0)
    return store(rows.withColumn("member", monotonically_increasing_id()))


def _split_by_selectivity(
    trimmed: DataFrame, max_edits: int, store: Store
) -> tuple[DataFrame, DataFrame | None]:
    """Return the buckets where a new segment separates most indexed lines, and the rest, if any.

    Repartitioning the rest would only replicate their lines.
    """
    segments = posexplode(F.slice("keys", 1, max_edits + 1)).alias("segment", "key")
    indexed = trimmed.where(col("probe") <= max_edits).select("bucket", segments)
    key_counts = indexed.groupBy("bucket", "segment", "key").count()
    collision_rate = F.sum(F.pow("count", 2) - col("count")) / F.pow(F.sum("count"), 2)
    by_segment = key_counts.groupBy("bucket", "segment").agg(
        collision_rate.alias("shared")
    )
    return split_oversized_buckets(
        trimmed, F.min("shared") > 0.25, store, judged_by=by_segment
    )


def _refine_entries(trimmed: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket trimmed lines, probing only the one length that a bucket's indexed lines share."""
    length_diffs = lit([probe.shorter for probe in _select_probes(max_edits)])
    required_keys = transform(
        "keys", lambda key, i: when(length_diffs[i] == length_diffs[trimmed.probe], key)
    )
    entries = _find_colliding_entries(
        trimmed.withColumn("keys", required_keys), "member"
    )
    return entries.join(trimmed.drop("probe", "bucket"), "member")


def _common_prefix_length(least: Column, greatest: Column) -> Column:
    """Return the length of the prefix common to two strings and all that sort between them."""

    def extend_prefix(acc: Column, step: Column) -> Column:
        length = acc + step
        is_common = (length <= F.length(least)) & (
            F.left(least, length) == F.left(greatest, length)
        )
        return when(is_common, length).otherwise(acc)

    return aggregate(
        lit([2**bit for bit in reversed(range(31))]), lit(0), extend_prefix
    )


def _tile_buckets(oversized: DataFrame, num_parts: Column) -> DataFrame:
    """Hash each bucket's lines into `num_parts` parts and create a bucket per pair of parts."""
    part_counts = oversized.groupBy("bucket").agg(num_parts.alias("parts"))
    rows = lookup_join(oversized, part_counts, ["bucket"], spread_by=["line_id"])
    rows = rows.withColumn("own", pmod(xxhash64("line_id"), col("parts")))
    rows = rows.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    tile = xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return rows.where("own != other").withColumn("bucket", tile)


def _verify_candidates(
    batch: pa.RecordBatch, max_edits: int, only_earliest: bool
) -> tuple:
    """Verify candidate pairs by edit distance, returning all matches or each line's earliest."""
    locations = batch["place"]
    ids = batch["line_id"].to_numpy()
    by_location = pc.sort_indices(
        locations, [(field.name, "ascending") for field in locations.type]
    )
    ranks = np.argsort(by_location)
    earliest = ranks.copy()
    matches = [np.empty((2, 0), np.int64)]
    distance = BandedDistance(batch["line"], max_edits)
    is_indexed = batch["probe"].to_numpy() <= max_edits
    for candidates in pairs_in_runs(batch["bucket"].to_numpy(), is_indexed):
        left, right = distance.plausible(*candidates)
        earlier, later = pairs = np.where(
            ranks[left] < ranks[right], (left, right), (right, left)
        )
        pairs = pairs[
            :, (ids[earlier] != ids[later]) & (ranks[earlier] < earliest[later])
        ]
        earlier, later = verified = pairs[:, distance.between(*pairs) <= max_edits]
        if only_earliest:
            np.minimum.at(earliest, later, ranks[earlier])
        else:
            matches.append(verified)
    matched = np.flatnonzero(earliest < ranks)
    earlier, later = np.hstack(
        [*matches, [np.argsort(ranks)[earliest[matched]], matched]]
    )
    return ids[later], locations.take(later), locations.take(earlier)
