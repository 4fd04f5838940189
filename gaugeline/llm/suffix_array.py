"""Exact substring deduplication: remove all copies of long repeats using blockwise suffix arrays.

Spark partitions the corpus into blocks of excerpts so that all occurrences of a substring are
colocated (see `excerpts`). Each block's suffix array is built following Kärkkäinen (TCS 2007):
splitters divide the suffixes into buckets, which are sorted one at a time. No comparison reads more
than `PERIOD` bytes, because longer ties are resolved by the precomputed ranks of a difference-cover
sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from gaugeline.llm.arrays import flatten_bytes, concat_ranges, run_heads, run_offsets
from gaugeline.llm.buckets import map_buckets
from gaugeline.llm.documents import sliced_udf, sanitized_text, join_document_results
from gaugeline.llm.excerpts import (
    AnchorConfig,
    ByteSymbols,
    merge_spans,
    map_spans_to_documents,
    find_candidate_excerpts,
    collect_spans_by_document,
)
from gaugeline.scratch import scratch_tables
from gaugeline.session import materialize

MIN_BYTES = 400
SHORTEST_PREFIX = 64
MAX_EXCERPTS = 5_000
SUFFIXES_PER_BUCKET = 20_000

# A minimum difference cover: every residue modulo the period is a difference of two elements.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that moves both to sampled positions.
_COMMON_SHIFT = (_IS_SAMPLED[:, None] & _IS_SAMPLED[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class BlockwiseSuffixSorter:
    """Sorts suffixes using memory for one bucket plus about one rank per seven bytes of text.

    The text is treated as zero-padded, and ties put the shorter suffix first. This matches
    standard lexicographic order.
    """

    def __init__(self, text: np.ndarray) -> None:
        self._periods = len(text) // PERIOD + 2
        self._text = np.pad(text, (0, 3 * PERIOD))
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in order, in buckets of about `bucket_size`.

        Suffixes that share their first eight bytes are in the same bucket.
        """
        keys = self.prefixes(suffixes, 8).view(">u8").astype(np.uint64)
        splitters = np.unique(np.sort(keys[:: max(1, bucket_size // 16)])[16::16])
        bucket_ids = np.searchsorted(splitters, keys).astype(np.int32)
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def prefixes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return the first `length` bytes of each suffix as comparable byte strings."""
        count = len(self._text) - length + 1
        return np.ndarray(count, f"S{length}", self._text, strides=1)[suffixes]

    def _rank_sample(self) -> np.ndarray:
        """Rank sampled suffixes by their first `PERIOD` bytes, breaking ties by prefix doubling."""
        positions = np.add.outer(
            np.arange(self._periods) * PERIOD, DIFFERENCE_COVER
        ).ravel()
        prefixes = self.prefixes(positions, PERIOD)
        tied = np.argsort(prefixes)
        ranks = np.empty(len(tied), np.int64)
        indices = np.arange(len(tied))
        keys, step = prefixes[tied], len(DIFFERENCE_COVER)
        while len(tied):
            runs = run_offsets(keys)
            sizes = np.diff(runs)
            ranks[tied] = np.repeat(indices[runs[:-1]], sizes)
            is_tied = np.repeat(sizes > 1, sizes)
            tied, indices = tied[is_tied], indices[is_tied]
            # Past the end of the text, the suffix that starts later sorts first.
            next_ranks = np.where(
                tied + step < len(ranks), ranks.take(tied + step, mode="clip"), ~tied
            )
            keys = ranks[tied] * 2 * len(ranks) + next_ranks
            order = np.argsort(keys)
            tied = tied[order]
            keys = keys[order]
            step = 2 * step
        return ranks

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then quicksort all ties at once by sample rank."""
        prefixes = self.prefixes(suffixes, PERIOD)
        order = np.argsort(prefixes)
        suffixes = suffixes[order]
        indices = np.arange(len(order))
        groups = np.cumsum(run_heads(prefixes[order]))
        while (sizes := np.diff(run_offsets(groups))).max(initial=0) > 1:
            indices = indices[np.repeat(sizes > 1, sizes)]
            sizes = sizes[sizes > 1]
            tied = suffixes[indices]
            pivots = np.repeat(np.cumsum(sizes) - sizes // 2, sizes)
            keys = 3 * pivots + self._compare(tied, tied[pivots])
            order = np.argsort(keys, kind="stable")
            suffixes[indices], groups = tied[order], keys[order]
        return suffixes

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first `PERIOD` bytes, returning -1, 0 or 1."""
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]


def find_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, *, max_excerpts: int = MAX_EXCERPTS
) -> DataFrame:
    """Find byte ranges `(start, stop)` covering every repeated substring of `min_bytes` bytes.

    Each row identifies its document by `doc_id` and `text_hash`. Ranges may overlap.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    anchor_config = AnchorConfig(
        ByteSymbols, min_bytes, min(SHORTEST_PREFIX, min_bytes // 4)
    )
    with scratch_tables(docs.sparkSession) as store:
        excerpts = find_candidate_excerpts(docs, anchor_config, max_excerpts, store)
        distinct = excerpts.groupBy("bucket", "digest", "body").agg(
            F.sum(size("starts")).alias("copies")
        )
        repeats = map_buckets(
            distinct,
            lambda block: _find_repeated_ranges(block, min_bytes),
            "digest binary, start int, stop int",
            order=["digest"],
        )
        return materialize(map_spans_to_documents(excerpts, repeats))


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, *, max_excerpts: int = MAX_EXCERPTS
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap, repeat within a document or come
    from duplicate rows. Matches are computed on the original input and never span documents.
    `removed` lists the deleted byte ranges and `kept_bytes` holds the remaining bytes. `text` is
    the remaining text, minus any multi-byte characters split by a removal.
    """
    spans = collect_spans_by_document(
        find_repeated_substrings(docs, min_bytes, max_excerpts=max_excerpts)
    )
    schema = (
        "text string, kept_bytes binary, removed array<struct<start: int, stop: int>>"
    )
    remove_udf = sliced_udf(_remove_byte_spans, schema)
    return join_document_results(
        docs,
        spans,
        lambda result: remove_udf(sanitized_text().cast("binary"), result.spans),
    )


def _find_repeated_ranges(block: pa.RecordBatch, window_size: int) -> tuple:
    """Find repeated ranges by summing copy counts over sorted suffixes with the same prefix."""
    text, offsets = flatten_bytes(block["body"])
    lengths = np.diff(offsets)
    copies = np.repeat(
        np.minimum(block["copies"].to_numpy(), 2).astype(np.uint8), lengths
    )
    sorter = BlockwiseSuffixSorter(text)
    is_repeated = np.zeros(len(text), bool)
    suffixes = concat_ranges(offsets[:-1], lengths - window_size + 1)
    for bucket in sorter.sorted_buckets(suffixes, SUFFIXES_PER_BUCKET):
        prefix_ids = np.cumsum(run_heads(sorter.prefixes(bucket, window_size)))
        is_repeated[bucket] = np.bincount(prefix_ids, copies[bucket])[prefix_ids] > 1
    # No window starts in an excerpt's last bytes, so a run never spans two excerpts.
    bounds = np.flatnonzero(np.diff(is_repeated, prepend=False))
    starts = bounds[::2]
    stops = bounds[1::2] + window_size - 1
    excerpt_idx = np.searchsorted(offsets, starts, "right") - 1
    return (
        block["digest"].take(excerpt_idx),
        starts - offsets[excerpt_idx],
        stops - offsets[excerpt_idx],
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> tuple[list, list, list]:
    removed_spans = [merge_spans(doc_spans) for doc_spans in spans.to_pylist()]
    cleaned_texts, kept_bytes = [], []
    for text, merged_spans in zip(texts.to_pylist(), removed_spans):
        bounds = [0, *(bound for span in merged_spans for bound in span), len(text)]
        segments = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        cleaned_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
            if merged_spans
            else text
        )
        kept_bytes.append(b"".join(segments))
    return cleaned_texts, kept_bytes, removed_spans
