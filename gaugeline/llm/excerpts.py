"""Partition the search for repeated windows, for both the suffix tree and the suffix array.

Shuffling every suffix would transfer the corpus once per symbol of the window. Instead, each window
selects an anchor (a minimizer): the position of its n-gram with the smallest hash. The anchor
depends only on the window's content, so identical windows are assigned to the same bucket.
Adjacent windows usually share an anchor and are shuffled together as one excerpt.

Hashes are used only for partitioning. Repeats are detected by comparing the actual symbols.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    sort_array,
)

from gaugeline.llm.arrays import flatten_bytes, run_heads, split_words
from gaugeline.llm.buckets import drop_singleton_buckets, split_oversized_buckets
from gaugeline.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    slice_by_size,
    join_document_results,
)
from gaugeline.operators.batches import arrow_schema
from gaugeline.operators.frames import union_all
from gaugeline.operators.lookups import lookup_join
from gaugeline.scratch import Store

# `digest` identifies the `body` and its anchor, `lead` is the number of symbols before the anchor,
# and `starts` lists the offsets at which the excerpt occurs in the document.
_EXCERPT_SCHEMA = (
    "doc_id bigint, text_hash bigint, bucket bigint, digest binary, body binary, lead int, "
    "starts array<int>"
)
_ANCHOR_SCHEMA = "doc_id bigint, text_hash bigint, bucket bigint"
_WINDOW_BATCH_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)


class ByteSymbols:
    """Texts flattened into a single byte sequence."""

    def __init__(self, texts: pa.Array) -> None:
        self.codes, self.offsets = flatten_bytes(texts)

    def spell(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the bytes in each symbol range."""
        return _slice_bytes(self.codes, starts, stops)


class WordSymbols:
    """Texts flattened into a single sequence of word hashes, ignoring whitespace differences."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = split_words(texts.cast(pa.string()))
        vocab_bytes = self._words.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)
        self.codes, self.offsets = hashes[self._words.ids], self._words.offsets

    def spell(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each symbol range, joined by single spaces."""
        padded_vocab = pc.binary_join_element_wise(self._words.vocabulary, "", " ")
        data, offsets = flatten_bytes(padded_vocab.take(self._words.ids))
        return _slice_bytes(data, offsets[starts], offsets[stops] - 1)


class AnchorConfig(NamedTuple):
    """Settings for bucketing windows of `window` symbols by the `prefix` symbols at each anchor."""

    symbols: type[ByteSymbols | WordSymbols]
    window: int
    prefix: int

    def lengthened(self) -> AnchorConfig:
        """Return a copy with a longer prefix. At full length, a bucket has one distinct window."""
        return self._replace(prefix=self.window - (self.window - self.prefix) // 4)


def find_candidate_excerpts(
    docs: DataFrame, config: AnchorConfig, max_bucket_size: int, store: Store
) -> DataFrame:
    """Return excerpts covering all repeated windows, up to `max_bucket_size` distinct per bucket.

    The first pass shuffles only hashes and filters out anchors that occur once in the corpus.
    Excerpts in oversized buckets are split again using a longer prefix.
    """
    texts = select_keyed_texts(docs)
    anchors = drop_singleton_buckets(store(_extract_anchors(texts, config)))
    candidate_buckets = anchors.groupBy(*DOCUMENT_KEY).agg(
        collect_set("bucket").alias("wanted")
    )
    pending = join_document_results(texts, candidate_buckets, how="inner").select(
        *DOCUMENT_KEY,
        col("text").alias("body"),
        array(lit(0)).alias("starts"),
        "wanted",
    )
    completed = []
    while pending is not None:
        excerpts = store(_extract_excerpts(pending, config))
        if config.prefix == config.window:
            return union_all(*completed, excerpts)
        within_limit, pending = split_oversized_buckets(
            excerpts, count_distinct("digest") > max_bucket_size, store
        )
        completed.append(within_limit)
        config = config.lengthened()
    return union_all(*completed)


def map_spans_to_documents(excerpts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Map excerpt spans `(digest, start, stop, ...)` to offsets in every containing document."""
    occurrences = excerpts.select(
        "digest", *DOCUMENT_KEY, explode("starts").alias("shift")
    )
    shifted = {bound: col(bound) + col("shift") for bound in ("start", "stop")}
    return (
        lookup_join(occurrences, repeats, ["digest"])
        .withColumns(shifted)
        .drop("digest", "shift")
    )


def collect_spans_by_document(repeats: DataFrame) -> DataFrame:
    """Collect sorted, distinct `spans` per document; their count is bounded by document length."""
    spans = sort_array(collect_set(array("start", "stop")))
    return repeats.groupBy(*DOCUMENT_KEY).agg(spans.alias("spans"))


def merge_spans(spans: list[list[int]] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, stop in spans or []:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def total_span_length(spans_col: str) -> Column:
    """Return the total number of symbols in a column of disjoint `(start, stop)` spans."""
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. Positions are offsets into the concatenated texts."""

    text: np.ndarray
    bucket: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def _extract_anchors(texts: DataFrame, config: AnchorConfig) -> DataFrame:
    schema = arrow_schema(_ANCHOR_SCHEMA)

    def extract_partition_anchors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_size(batch["text"])
        ):
            runs = _winnow(config.symbols(rows["text"]), config)
            # Periodic text repeats one anchor many times; two rows are enough to mark a duplicate.
            is_first = run_heads(runs.text, runs.bucket)
            keep_mask = is_first | np.roll(is_first, 1)
            doc_keys = rows.select(DOCUMENT_KEY).take(runs.text[keep_mask])
            yield pa.record_batch(
                [*doc_keys.columns, runs.bucket[keep_mask]], schema=schema
            )

    return texts.mapInArrow(extract_partition_anchors, _ANCHOR_SCHEMA)


def _extract_excerpts(passages: DataFrame, config: AnchorConfig) -> DataFrame:
    schema = arrow_schema(_EXCERPT_SCHEMA)

    def extract_partition_excerpts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Excerpts overlap more as the prefix grows, so process fewer passages at a time.
        limit = 2**21 * (config.window - config.prefix + 1) // config.window
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_size(batch["body"], limit)
        ):
            yield pa.record_batch(_build_excerpt_columns(rows, config), schema=schema)

    return passages.mapInArrow(extract_partition_excerpts, _EXCERPT_SCHEMA)


def _build_excerpt_columns(rows: pa.RecordBatch, config: AnchorConfig) -> list:
    symbols = config.symbols(rows["body"])
    runs = _winnow(symbols, config)
    if "wanted" in rows.schema.names:
        is_candidate = np.isin(runs.bucket, rows["wanted"].flatten().to_numpy())
        runs = _AnchorRuns(*(values[is_candidate] for values in runs))
    bodies = symbols.spell(runs.start, runs.stop)
    keys = zip(
        runs.text.tolist(),
        runs.bucket.tolist(),
        bodies,
        (runs.anchor - runs.start).tolist(),
    )
    passage_starts = rows["starts"].to_pylist()
    starts_by_key = defaultdict(list)
    for key, start in zip(keys, (runs.start - symbols.offsets[runs.text]).tolist()):
        starts_by_key[key] += [offset + start for offset in passage_starts[key[0]]]
    text_idx, buckets, bodies, anchor_offsets = (
        [key[field] for key in starts_by_key] for field in range(4)
    )
    doc_keys = rows.select(DOCUMENT_KEY).take(pa.array(text_idx, pa.int64()))
    digests = list(map(xxhash.xxh3_128_digest, bodies, anchor_offsets))
    return [
        *doc_keys.columns,
        buckets,
        digests,
        bodies,
        anchor_offsets,
        list(starts_by_key.values()),
    ]


def _winnow(symbols: ByteSymbols | WordSymbols, config: AnchorConfig) -> _AnchorRuns:
    """Select anchors over the concatenated texts, then clip each run to its anchor's text."""
    codes = symbols.codes
    offsets = symbols.offsets
    window = config.window
    run_batches = [np.empty((3, 0), np.int64)]
    prev_anchor = -1
    for base in range(0, len(codes) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_ngrams(
            codes[base : base + _WINDOW_BATCH_SIZE + window - 1], config.prefix
        )
        min_idx = _sliding_argmin(hashes, window - config.prefix + 1)
        changed = run_heads(min_idx)
        changed[0], prev_anchor = min_idx[0] + base != prev_anchor, min_idx[-1] + base
        run_starts = np.flatnonzero(changed)
        run_batches.append(
            [
                hashes[min_idx[run_starts]].view(np.int64),
                min_idx[run_starts] + base,
                run_starts + base,
            ]
        )
    bucket, anchor, first_window = np.concatenate(run_batches, axis=1)
    text_idx = np.searchsorted(offsets, anchor, "right") - 1
    start = np.maximum(first_window, offsets[text_idx])
    stop = np.minimum(
        np.append(first_window, len(codes))[1:] + window - 1, offsets[text_idx + 1]
    )
    valid = stop - start >= window
    return _AnchorRuns(
        text_idx[valid], bucket[valid], anchor[valid], start[valid], stop[valid]
    )


def _hash_ngrams(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` symbols using prefix doubling."""
    hashes = codes.astype(np.uint64)
    for step in _doubling_steps(length):
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes = combined
    return hashes * _HASH_MULTIPLIER


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, comparing the high bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & _POSITION_MASK).view(np.int64)


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    buffer = data.tobytes()
    return (buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))
