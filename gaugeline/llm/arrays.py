"""NumPy and Arrow helpers for ragged arrays: strings or lists stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PAIR_BATCH_SIZE = 200_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_heads(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_heads(*columns)), len(columns[0]))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pairs_in_runs(
    keys: np.ndarray, left_mask: np.ndarray | bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of indices pairing each `left_mask` row with later rows in its run."""
    offsets = run_offsets(keys)
    indices = np.arange(len(keys))
    pair_counts = (np.repeat(offsets[1:], np.diff(offsets)) - indices - 1) * left_mask
    for batch in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        yield np.repeat(indices[batch], pair_counts[batch]), concat_ranges(
            indices[batch] + 1, pair_counts[batch]
        )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings into a byte array and per-string offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings into a code point array and per-string offsets."""
    utf32_bytes = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def code_points_to_texts(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild strings from code points and offsets. Inverse of `flatten_code_points`."""
    data = code_points.astype("<i4").tobytes().decode("utf-32-le").encode()
    byte_offsets = lengths_to_offsets(
        1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    )[offsets]
    buffers = pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: a vocabulary, flat word ids and per-text offsets into the ids."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def extract_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercased words consisting of letters and combining marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )
