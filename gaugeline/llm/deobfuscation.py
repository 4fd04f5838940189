"""Restore words obfuscated by leetspeak, inserted separators or repeated letters.

Obfuscation is modelled as a noisy channel. Each observed character can be kept, replaced with a
similar-looking letter, or deleted, each at a cost. The Viterbi algorithm finds the lattice path
that minimises the channel cost plus the surprisal under a character language model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.llm.arrays import (
    flatten_code_points,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_heads,
    split_words,
    code_points_to_texts,
)
from gaugeline.llm.documents import (
    sliced_udf,
    slice_by_size,
    sanitized_text,
    with_fields,
)

# Maps each leetspeak character to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}
# Characters that may be inserted between the letters of a word.
SEPARATORS = " .-_*,/~"

# Channel costs, in nats.
SYMBOL_COST = 4.0  # keep a leetspeak character next to letters as a literal
LEET_COST = 3.0  # replace a leetspeak character with a letter
DOUBLED_COST = 7.0  # delete the second of exactly two identical characters
STRETCHED_COST = 0.5  # delete a repeated character in a longer run
SPLIT_COST = 9.0  # delete a separator that splits a word
INITIALS_COST = (
    4.0  # keep a separator between two single characters; deleting it is free
)
# A word with a letter above this surprisal may be a fragment, so adjacent numbers may be leetspeak.
SUSPICIOUS_SURPRISAL = 9.0
# Cap the per-letter cost; otherwise the decoder would merge words in scripts the model never saw.
MAX_SURPRISAL = 12.0

# The model uses 4-grams over 32 symbols: 0 is a word boundary, 1 to 26 are a to z, and all other
# letters share the remaining symbols.
_BITS, _ORDER = 5, 4
_NUM_CONTEXTS = 2 ** (_BITS * (_ORDER - 1))
_SYMBOL_LOOKUP = np.array(
    [27 + code % 5 if chr(code).isalpha() else 0 for code in range(0x10000)], np.uint8
)
_SYMBOL_LOOKUP[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LEET_LOOKUP = np.array(
    [[*map(ord, LEET.get(chr(code), "").ljust(2, "\0"))] for code in range(128)]
)
_IS_SEPARATOR = np.array([chr(code) in SEPARATORS for code in range(128)])
_NO_SYMBOL = -1
# Wildcard for a symbol that depends on the lattice path.
_ANY_SYMBOL = 2**_BITS
# Placeholder for a space across which letters are not evidence that a number is leetspeak.
_HARD_SEPARATOR = "\t"


class CharacterModel:
    """Within-word character 4-gram language model with Witten-Bell smoothing."""

    def __init__(self, counts: np.ndarray) -> None:
        ngram_counts = counts.reshape((2**_BITS,) * _ORDER)
        probabilities = np.full(2**_BITS, 2.0**-_BITS)
        for backoff in reversed(range(_ORDER)):
            order_counts = ngram_counts.sum(axis=tuple(range(backoff)))
            num_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
            totals = order_counts.sum(axis=-1, keepdims=True)
            probabilities = (order_counts + num_distinct * probabilities) / (
                totals + num_distinct
            )
        self._costs = (
            np.minimum(-np.log(probabilities), MAX_SURPRISAL).astype(np.float32).ravel()
        )
        # Non-letter characters after a word boundary have zero cost.
        self._costs[0] = 0

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, lowercased and single-spaced."""
        words = split_words(pc.utf8_lower(texts))
        chars = _CharacterBuffer(words.vocabulary)
        vocab_suspicious = chars.any(self._costs[chars.grams()] > SUSPICIOUS_SURPRISAL)
        vocab_single_char = chars.count(chars.letter | chars.leet) == 1

        # Link possible fragments: three consecutive single characters, or a high-surprisal word.
        single_char = vocab_single_char[words.ids]
        suspicious = vocab_suspicious[words.ids]
        spaced = np.append(False, single_char[1:] & single_char[:-1])[
            : len(single_char)
        ]
        linked = (
            spaced & (np.roll(spaced, 1) | np.roll(spaced, -1))
            | suspicious
            | np.roll(suspicious, 1)
        )

        # Split only at spaces that the best path keeps, so segmentation cannot change the result.
        is_start = np.append(~(linked | self._may_join(chars, words.ids)), True)
        is_start[words.offsets] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts)
        multiword_idx = np.flatnonzero(sizes > 1)
        word_idx = concat_ranges(starts[multiword_idx], sizes[multiword_idx])
        separators = pa.array([_HARD_SEPARATOR, " ", ""]).take(
            np.where(is_start[word_idx], 2, linked[word_idx])
        )
        tokens = pc.binary_join_element_wise(
            separators, words.vocabulary.take(words.ids[word_idx]), ""
        )
        phrases = pc.binary_join(
            list_array(lengths_to_offsets(sizes[multiword_idx]), tokens), ""
        )
        phrases = phrases.dictionary_encode()

        # Unambiguous words have a single lattice path, so they need no decoding.
        ambiguous_ids = np.flatnonzero(chars.any(chars.ambiguous()))
        segments = pa.concat_arrays(
            [words.vocabulary.take(ambiguous_ids), phrases.dictionary]
        )
        vocab_to_output = np.arange(len(vocab_suspicious))
        vocab_to_output[ambiguous_ids] = len(vocab_suspicious) + np.arange(
            len(ambiguous_ids)
        )
        output_ids = vocab_to_output[words.ids[starts[:-1]]]
        output_ids[multiword_idx] = (
            len(vocab_suspicious) + len(ambiguous_ids) + phrases.indices.to_numpy()
        )
        restored = pa.concat_arrays([words.vocabulary, self._decode(segments)]).take(
            output_ids
        )
        return pc.binary_join(
            list_array(np.searchsorted(starts, words.offsets), restored), " "
        )

    def _may_join(self, chars: _CharacterBuffer, word_ids: np.ndarray) -> np.ndarray:
        """Flag words where deleting the preceding space could lower the cost of some path."""
        first = chars.offsets[:-1]
        last = chars.offsets[1:] - 2
        # A trailing separator such as a comma ends the word unless also deleted, at the same cost.
        has_trailing_sep = chars.separator[last]
        suffixes = chars.certain(last - has_trailing_sep, -1)[::-1]
        prefixes = chars.certain(first, 1)
        prev_ids = np.roll(word_ids, 1)
        radix = _ANY_SYMBOL + 1
        gain = -SPLIT_COST * (1 + has_trailing_sep[prev_ids])
        for n, savings in enumerate(self._savings):
            left = np.ravel_multi_index(
                suffixes[n:], (radix,) * (_ORDER - 1 - n)
            ) * radix ** (n + 1)
            right = np.ravel_multi_index(prefixes[: n + 1], (radix,) * (n + 1))
            gain += savings[left[prev_ids] + right[word_ids]]
        isolated = chars.lone()
        return (gain >= 0) | isolated[last][prev_ids] & isolated[first][word_ids]

    @cached_property
    def _savings(self) -> list[np.ndarray]:
        """Cost saved on the next three 4-grams by deleting a space; maximum for `_ANY_SYMBOL`."""
        costs = self._costs.reshape((2**_BITS,) * _ORDER).copy()
        # A word boundary resets the context.
        costs[:, 0], costs[:, :, 0] = costs[0, 0], costs[0, 0, 0]
        tables = []
        for split_costs in (costs[..., :1] + costs[0, 0, 0], costs[0, 0], costs[0]):
            savings = split_costs - costs
            for axis in range(_ORDER):
                savings = np.concatenate(
                    [savings, savings.max(axis, keepdims=True)], axis
                )
            tables.append(savings.ravel())
        return tables

    def _decode(self, segments: pa.Array) -> pa.Array:
        chars = _CharacterBuffer(segments)
        decoded = self._viterbi(*chars.lattice())
        decoded[chars.offsets[1:] - 1] = _NO_SYMBOL
        keep_mask = decoded != _NO_SYMBOL
        return code_points_to_texts(
            decoded[keep_mask], lengths_to_offsets(keep_mask)[chars.offsets]
        )

    def _viterbi(self, candidates: np.ndarray, channel_costs: np.ndarray) -> np.ndarray:
        """Return the best path's candidate at each position, using n-gram contexts as states."""
        allowed = np.isfinite(channel_costs)
        pos, context, is_last = _find_ambiguous_regions(
            _codes_to_symbols(candidates[:, 0]), allowed[:, 1:].any(axis=1)
        )
        cost = np.zeros(len(pos))
        backpointers = np.arange(len(pos))
        steps = []
        while len(pos):
            path, candidate = np.nonzero(allowed[pos])
            pos, emitted = pos[path], candidates[pos[path], candidate]
            ngram = context[path] << _BITS | _codes_to_symbols(emitted)
            cost = (
                cost[path]
                + channel_costs[pos, candidate]
                + self._costs[ngram] * (emitted != _NO_SYMBOL)
            )
            context = np.where(
                emitted == _NO_SYMBOL,
                context[path],
                ngram % _NUM_CONTEXTS * (_codes_to_symbols(emitted) > 0),
            )
            state = pos * _NUM_CONTEXTS + context * ~is_last[pos]
            # Complex keys sort by state, then cost; the stable sort is fast on nearly sorted input.
            order = np.argsort(state + 1j * cost, kind="stable")
            best = order[run_heads(state[order])]
            steps.append((pos[best], emitted[best], backpointers[path[best]]))
            backpointers = np.flatnonzero(~is_last[pos[best]])
            pos = pos[best[backpointers]] + 1
            context = context[best[backpointers]]
            cost = cost[best[backpointers]]

        decoded = candidates[:, 0].copy()
        paths = np.empty(0, np.int64)
        for pos, emitted, backpointers in reversed(steps):
            paths = np.concatenate([paths, np.flatnonzero(is_last[pos])])
            decoded[pos[paths]] = emitted[paths]
            paths = backpointers[paths]
        return decoded


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on the letter 4-gram counts of all texts, skipping words that look obfuscated."""

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CONTEXTS << _BITS, np.int64)
        for texts in (
            batch[0][chunk] for batch in batches for chunk in slice_by_size(batch[0])
        ):
            words = split_words(pc.utf8_lower(texts))
            chars = _CharacterBuffer(words.vocabulary)
            word_counts = (
                np.bincount(words.ids, minlength=len(words.vocabulary))
                * ~chars.disguised()
            )
            np.add.at(counts, chars.grams(), np.repeat(word_counts, chars.sizes))
        ngram_ids = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch([ngram_ids, counts[ngram_ids]], ["gram", "n"])

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition_ngrams, "gram bigint, n bigint"
    )
    ngrams, totals = partial_counts.groupBy("gram").sum("n").toArrow().columns
    return CharacterModel(
        np.bincount(ngrams.to_numpy(), totals.to_numpy(), _NUM_CONTEXTS << _BITS)
    )


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a `restored` column with the deobfuscated, lowercased and single-spaced text."""
    udf = sliced_udf(lambda texts: [model.restore(texts)], "restored string")
    return with_fields(docs, udf(sanitized_text()))


class _CharacterBuffer:
    """Flat buffer of code points and character masks, with a space appended to each string."""

    def __init__(self, strings: pa.Array) -> None:
        self.codes, self.offsets = flatten_code_points(
            pc.binary_join_element_wise(strings, "", " ")
        )
        self.apart = self.codes == ord(_HARD_SEPARATOR)
        self.codes = np.where(self.apart, ord(" "), self.codes)
        self.sizes = np.diff(self.offsets)
        self.symbols = _codes_to_symbols(self.codes)
        self.letter = self.symbols > 0
        self.leet = (_LEET_LOOKUP[:, 0] > 0).take(self.codes, mode="clip")
        self.separator = _IS_SEPARATOR.take(self.codes, mode="clip")
        self.repeat = (self.codes == np.roll(self.codes, 1)) & (self.letter | self.leet)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each string."""
        return np.diff(lengths_to_offsets(mask)[self.offsets])

    def any(self, mask: np.ndarray) -> np.ndarray:
        """Flag strings with any character selected by `mask`. Optimised for sparse masks."""
        has_match = np.zeros(len(self.sizes), bool)
        has_match[np.searchsorted(self.offsets, np.flatnonzero(mask), "right") - 1] = (
            True
        )
        return has_match

    def grams(self) -> np.ndarray:
        """Return the bit-packed n-gram ending at each character, truncated at word boundaries."""
        ngrams = self.symbols.astype(np.int32)
        in_word = True
        for lag in range(1, _ORDER):
            prev_symbols = np.roll(self.symbols, lag) * in_word
            ngrams |= prev_symbols.astype(np.int32) << (_BITS * lag)
            in_word = prev_symbols > 0
        return ngrams

    def disguised(self) -> np.ndarray:
        """Flag strings with leetspeak next to a letter, an inner separator, or a tripled letter."""
        prev_is_letter = np.roll(self.letter, 1)
        next_is_letter = np.roll(self.letter, -1)
        inner_sep = (
            self.separator & prev_is_letter & next_is_letter & (self.codes != ord(" "))
        )
        tripled = self.letter & self.repeat & np.roll(self.repeat, 1)
        return self.any(
            self.leet & (prev_is_letter | next_is_letter) | inner_sep | tripled
        )

    def ambiguous(self) -> np.ndarray:
        """Flag characters within a word that could be replaced or deleted."""
        return self.leet | self.repeat | self.separator & (self.codes != ord(" "))

    def lone(self) -> np.ndarray:
        """Flag single characters between two separators."""
        return (
            ~self.separator & np.roll(self.separator, 1) & np.roll(self.separator, -1)
        )

    def certain(self, positions: np.ndarray, step: int) -> list[np.ndarray]:
        """Read three symbols from `positions` by `step`; path-dependent ones are `_ANY_SYMBOL`."""
        # One letter of a repeated run is always kept, and it does not matter which.
        repeated = self.letter & (self.codes == np.roll(self.codes, step))
        is_ambiguous = self.leet | self.separator | repeated
        symbols, path_dependent = [], False
        for pos in (positions + step * n for n in range(_ORDER - 1)):
            path_dependent = path_dependent | is_ambiguous.take(pos, mode="wrap")
            symbols.append(
                np.where(
                    path_dependent, _ANY_SYMBOL, self.symbols.take(pos, mode="wrap")
                )
            )
        return symbols

    def lattice(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's candidates and costs: itself, two substitutions, and deletion."""
        letters = _LEET_LOOKUP.take(self.codes, axis=0, mode="clip")
        candidates = np.column_stack(
            [self.codes, letters, np.full(len(self.codes), _NO_SYMBOL)]
        )
        bounds = np.sort(np.append(self.offsets, np.flatnonzero(self.apart) + 1))
        in_word = np.repeat(
            np.diff(lengths_to_offsets(self.letter)[bounds]) > 0, np.diff(bounds)
        )
        costs = np.full(candidates.shape, np.inf, np.float32)
        costs[:, 0] = SYMBOL_COST * self.leet
        costs[:, 1:3][(letters > 0) & in_word[:, None]] = LEET_COST
        costs[self.repeat & in_word, 3] = DOUBLED_COST
        in_long_run = self.repeat & (np.roll(self.repeat, 1) | np.roll(self.repeat, -1))
        costs[in_long_run & in_word, 3] = STRETCHED_COST
        costs[self.separator, 3] = SPLIT_COST
        isolated = self.lone()
        between_initials = (
            self.separator & np.roll(isolated, 1) & np.roll(isolated, -1) & in_word
        )
        costs[between_initials, 0], costs[between_initials, 3] = INITIALS_COST, 0
        costs[self.offsets[1:] - 1] = 0, np.inf, np.inf, np.inf
        return candidates, costs


def _find_ambiguous_regions(
    symbols: np.ndarray, is_ambiguous: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each ambiguous region's start and initial context, and a mask of where paths converge.

    All paths share one state after an unambiguous word boundary or three unambiguous letters. The
    regions between these positions are independent, so they can be decoded in parallel.
    """
    unambiguous = ~is_ambiguous
    has_fixed_context = np.logical_and.reduce(
        [np.roll(unambiguous, lag) for lag in range(_ORDER - 1)]
    )
    converged = has_fixed_context | unambiguous & (symbols == 0)
    branch_points = np.flatnonzero(is_ambiguous)
    starts = branch_points[run_heads(np.cumsum(converged)[branch_points])]
    context = np.zeros(len(starts), np.int64)
    for lag in range(_ORDER - 1, 0, -1):
        symbol = symbols.take(starts - lag, mode="wrap")
        context = (context << _BITS | symbol) * (symbol > 0)
    return starts, context, converged


def _codes_to_symbols(codes: np.ndarray) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(codes, mode="clip")
