"""Remove passages duplicated from earlier documents, using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine. As in ERA (Mansour et al., VLDB 2011),
variable-length prefixes partition the suffixes into groups that fit in memory, and each subtree is
built independently. The tree is sparse: its leaves are the word suffixes starting at the anchors
selected by `excerpts`, and every window contains an anchor. An internal node is a right-maximal
repeat; extending it left for as long as its leaves match gives a maximal repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from gaugeline.functions.columns import MAX_LONG
from gaugeline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    split_words,
)
from gaugeline.llm.buckets import map_buckets
from gaugeline.llm.documents import sliced_udf, sanitized_text, join_document_results
from gaugeline.llm.excerpts import (
    AnchorConfig,
    WordSymbols,
    merge_spans,
    map_spans_to_documents,
    find_candidate_excerpts,
    collect_spans_by_document,
)
from gaugeline.scratch import scratch_tables
from gaugeline.session import materialize

MIN_WORDS = 50
# Initial prefix length in words. Prefixes are extended where a subtree would have too many leaves.
SHORTEST_PREFIX = 12
MAX_LEAVES = 10_000

_WHITE_SPACE = np.frombuffer(b" \t\n\v\f\r", np.uint8)


class Subtree:
    """A compact trie, stored as sorted leaves and their longest common prefix (LCP) array.

    Each input string is a row of positive symbols, padded with zeros.
    """

    def __init__(self, strings: np.ndarray) -> None:
        keys = (
            np.ascontiguousarray(strings, ">u4")
            .view(f"S{4 * strings.shape[1]}")
            .ravel()
        )
        self.leaves = np.argsort(keys)
        sorted_strings = strings[self.leaves]
        matches = (sorted_strings[1:] == sorted_strings[:-1]) & (sorted_strings[1:] > 0)
        self.branch_depths = np.logical_and.accumulate(matches, axis=1).sum(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each string's highest ancestor that is at least `depth` symbols deep."""
        nodes = np.empty(len(self.leaves), np.int64)
        nodes[self.leaves] = lengths_to_offsets(self.branch_depths < depth)
        return nodes


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, *, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Find word spans `(start, stop)` covering every repeated window of `min_words` words.

    Each row identifies its document by `doc_id` and `text_hash`. `first_doc_id` is the lowest id
    containing the span's windows. A long repeat is returned as several overlapping spans.
    """
    anchor_config = AnchorConfig(
        WordSymbols, min_words, min(SHORTEST_PREFIX, -(-min_words // 4))
    )
    with scratch_tables(docs.sparkSession) as store:
        excerpts = find_candidate_excerpts(docs, anchor_config, max_leaves, store)
        leaves = excerpts.groupBy("bucket", "digest", "body", "lead").agg(
            F.sum(size("starts")).alias("copies"), F.min("doc_id").alias("first_doc_id")
        )
        repeats = map_buckets(
            leaves,
            lambda block: _find_repeated_windows(block, min_words),
            "digest binary, start int, stop int, first_doc_id bigint",
            order=["digest"],
        )
        return materialize(map_spans_to_documents(excerpts, repeats))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, *, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Remove from `text` each window of `min_words` words also found in a document with a lower id.

    Matches are computed on the original input and ignore whitespace. `removed` lists the deleted
    word spans as `(start, stop)`; the remaining text keeps its formatting. Repeats confined to one
    document or one id are kept. A null id is neither lower nor higher than any other id.
    """
    repeats = find_repeated_passages(docs, min_words, max_leaves=max_leaves)
    spans = collect_spans_by_document(repeats.where("first_doc_id < doc_id"))
    remove_udf = sliced_udf(
        _remove_word_spans, "text string, removed array<struct<start: int, stop: int>>"
    )
    return join_document_results(
        docs,
        spans,
        lambda result: remove_udf(sanitized_text().cast("binary"), result.spans),
    )


def _find_repeated_windows(block: pa.RecordBatch, window_size: int) -> tuple:
    """Find each excerpt's runs of repeated windows that share the same first document.

    Consider the window starting `shift` words before a leaf's suffix. Two leaves share it if they
    are under the same node at depth `window_size - shift` and their preceding `shift` words match.
    """
    words = split_words(block["body"].cast(pa.string()))
    left_lengths = block["lead"].to_numpy()
    anchors = words.offsets[:-1] + left_lengths
    right_lengths = words.offsets[1:] - anchors
    suffixes = Subtree(
        _read_padded_symbols(words.ids, anchors, 1, right_lengths, window_size)
    )
    contexts = Subtree(
        _read_padded_symbols(words.ids, anchors - 1, -1, left_lengths, window_size)
    )

    copies = block["copies"].to_numpy()
    leaf_doc_ids = block["first_doc_id"].fill_null(MAX_LONG).to_numpy()
    window_offsets = lengths_to_offsets(left_lengths + right_lengths - window_size + 1)
    first_doc_ids = np.empty(window_offsets[-1], np.int64)
    is_repeated = np.empty(window_offsets[-1], bool)
    for shift in range(left_lengths.max() + 1):
        leaves = np.flatnonzero(
            (left_lengths >= shift) & (right_lengths >= window_size - shift)
        )
        window_keys = suffixes.nodes_at(window_size - shift) * len(
            left_lengths
        ) + contexts.nodes_at(shift)
        _, group_ids = np.unique(window_keys[leaves], return_inverse=True)
        min_doc_ids = np.full(len(leaves), MAX_LONG)
        np.minimum.at(min_doc_ids, group_ids, leaf_doc_ids[leaves])
        idx = window_offsets[leaves] + left_lengths[leaves] - shift
        first_doc_ids[idx], is_repeated[idx] = (
            min_doc_ids[group_ids],
            np.bincount(group_ids, copies[leaves])[group_ids] > 1,
        )

    excerpt_idx = offsets_to_parent_indices(window_offsets)
    runs = run_offsets(excerpt_idx, first_doc_ids, is_repeated)
    starts = runs[:-1][is_repeated[runs[:-1]]]
    stops = runs[1:][is_repeated[runs[:-1]]]
    leaves = excerpt_idx[starts]
    first_doc_ids = first_doc_ids[starts]
    return (
        block["digest"].take(leaves),
        starts - window_offsets[leaves],
        stops - window_offsets[leaves] + window_size - 1,
        pa.array(first_doc_ids, mask=first_doc_ids == MAX_LONG),
    )


def _read_padded_symbols(
    ids: np.ndarray, starts: np.ndarray, direction: int, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Read up to `width` symbols forwards or backwards from each start into zero-padded rows."""
    steps = np.arange(width)
    symbols = ids.take(starts[:, None] + direction * steps, mode="clip") + 1
    return symbols * (steps < lengths[:, None])


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> tuple[list, list]:
    removed_spans = [merge_spans(doc_spans) for doc_spans in spans.to_pylist()]
    return [
        _remove_words(text, merged)
        for text, merged in zip(texts.to_pylist(), removed_spans)
    ], removed_spans


def _remove_words(text: bytes, word_spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in `word_spans` along with their trailing whitespace."""
    if not word_spans:
        return text
    is_whitespace = np.isin(np.frombuffer(b" " + text, np.uint8), _WHITE_SPACE)
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    bounds = [0, *word_starts[np.ravel(word_spans)].tolist(), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
