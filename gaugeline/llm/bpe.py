"""Encode and decode text with a byte-pair encoding (BPE) vocabulary.

The vocabulary is loaded from a `tokenizers` file, and results match that library with no special
tokens added or skipped. Merges are applied once per distinct word in each batch (see `merges`).
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from gaugeline.llm.arrays import flatten_bytes, list_array, lengths_to_offsets
from gaugeline.llm.documents import sliced_udf, sanitized_text, with_fields
from gaugeline.llm.merges import MergeTable

# Default byte-level pre-tokenization pattern, used unless the tokenizer file specifies another.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# In the vocabulary, printable Latin-1 bytes map to themselves and all others to U+0100 onward.
_PRINTABLE = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        _validate_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(rules).reshape(-1, 3))
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._splitter = _PreTokenizer(spec)

        # Without a decoder, decoding joins the raw token strings with spaces.
        self._to_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        to_bytes = _token_to_bytes if self._to_bytes else str.encode
        token_ids = range(max(id_to_token) + 1)
        self._spellings = pa.array(
            [to_bytes(id_to_token[i]) if i in id_to_token else None for i in token_ids]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens map directly to their ids."""
        words = []
        end_offsets = []
        added_positions = []
        added_ids = []
        for text in texts.to_pylist():
            for index, segment in enumerate(self._splitter.around_added(text)):
                if index % 2:
                    added_positions.append(len(words))
                    added_ids.append(self._added[segment])
                    words.append(segment)
                else:
                    words += self._splitter.words(segment)
            end_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.binary()).dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(symbols, offsets)

        added_tokens = list_array(
            np.arange(len(added_ids) + 1), pa.array(added_ids, pa.int32())
        )
        indices = dict_encoded.indices.to_numpy().copy()
        indices[added_positions] = len(dict_encoded.dictionary) + np.arange(
            len(added_positions)
        )
        word_tokens = pa.concat_arrays(
            [list_array(offsets, tokens), added_tokens]
        ).take(indices)
        return list_array(
            word_tokens.offsets.to_numpy()[[0, *end_offsets]], word_tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings))
        )
        tokens = self._spellings.take(masked_ids)
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            list_array(offsets, tokens.drop_null()), b"" if self._to_bytes else b" "
        )
        if self._to_bytes:
            return pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `token_ids` column without a shuffle. Null text produces an empty array."""
    udf = sliced_udf(lambda texts: [tokenizer.encode(texts)], "token_ids array<int>")
    return with_fields(docs, udf(sanitized_text()))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null array produces an empty string."""
    udf = sliced_udf(lambda ids: [tokenizer.decode(ids)], "decoded string")
    return with_fields(
        encoded, udf(coalesce("token_ids", array()).cast("array<bigint>"))
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, *, packed: bool = False
) -> DataFrame:
    """Add `n_tokens`, `token_ids` and `decoded` columns in a single Python UDF pass.

    If `packed` is set, `token_ids` is a binary value of little-endian 32-bit integers, the layout
    that training jobs memory-map.
    """

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [
            pc.list_value_length(ids),
            _pack_token_ids(ids) if packed else ids,
            tokenizer.decode(ids),
        ]

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_fields(docs, sliced_udf(round_trip, schema)(sanitized_text()))


class _PreTokenizer:
    """Normalizes text and splits it into words, to which BPE merges are applied independently.

    Python and the `tokenizers` library use different Unicode versions. Text containing a character
    they might handle differently falls back to that library, which is slower.
    """

    def __init__(self, spec: dict) -> None:
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._normalizers = _get_steps(spec["normalizer"], "normalizers")
        first_step = _get_steps(spec["pre_tokenizer"], "pretokenizers")[0]
        self._word = regex.compile(
            first_step.get("pattern", {}).get("Regex", _BYTE_LEVEL_PATTERN)
        )
        self._unsettled = re.compile(f"[^{_stable_unicode_class()}]")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._outline = json.dumps(spec | {"model": empty_model, "added_tokens": []})

    def around_added(self, text: str) -> list[str]:
        """Split text into alternating segments of regular text and added tokens."""
        return self._added.split(text)

    def words(self, text: str) -> list[str] | list[bytes]:
        """Normalize a segment of regular text and split it into words."""
        if not text.isascii() and self._unsettled.search(text):
            fallback = self._library
            normalized = (
                fallback.normalizer.normalize_str(text) if self._normalizers else text
            )
            return [
                _token_to_bytes(word)
                for word, _ in fallback.pre_tokenizer.pre_tokenize_str(normalized)
            ]
        for step in self._normalizers:
            text = _normalize(text, step)
        return self._word.findall(text)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._outline)


def _normalize(text: str, step: dict) -> str:
    if step["type"] == "Lowercase":
        # Match per-character lowercasing, which does not apply the Greek final sigma rule.
        return text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return regex.sub(pattern, step["content"].replace("\\", r"\\"), text)
    return unicodedata.normalize(step["type"], text)


def _stable_unicode_class() -> str:
    """Build a regex character class of Unicode 3.2 BMP characters whose category is unchanged."""
    old_categories = [
        unicodedata.ucd_3_2_0.category(chr(code)) for code in range(0x10000)
    ]
    is_stable = [
        category not in ("Cn", "Cs") and category == unicodedata.category(chr(code))
        for code, category in enumerate(old_categories)
    ]
    bounds = np.flatnonzero(np.diff(is_stable, prepend=False, append=False)).tolist()
    return "".join(
        f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in zip(bounds[::2], bounds[1::2])
    )


def _get_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _validate_spec(spec: dict) -> None:
    model = spec["model"]
    normalizers = {
        step["type"] for step in _get_steps(spec["normalizer"], "normalizers")
    }
    flags = ["single_word", "lstrip", "rstrip", *["normalized"] * bool(normalizers)]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    checks = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "normalizer": normalizers
        <= {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "Replace"},
        "pre_tokenizer": _is_single_pattern_split(
            _get_steps(spec["pre_tokenizer"], "pretokenizers")
        ),
        "decoder": (spec["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel",
        "added_tokens": not any(
            token[flag] for token in spec["added_tokens"] for flag in flags
        ),
    }
    if unsupported := [section for section, passed in checks.items() if not passed]:
        raise ValueError(f"the tokenizer has unsupported settings in {unsupported}")


def _is_single_pattern_split(steps: list[dict]) -> bool:
    """Return whether the steps only extract the matches of one regex and byte-encode them."""
    if [step["type"] for step in steps] not in (["ByteLevel"], ["Split", "ByteLevel"]):
        return False
    *splits, byte_level = steps
    return (
        not byte_level["add_prefix_space"]
        and byte_level.get("use_regex", True) != bool(splits)
        and all(split["invert"] and split["behavior"] == "Removed" for split in splits)
        and all("Regex" in split["pattern"] for split in splits)
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to bytes, using UTF-8 for added tokens outside the byte-level alphabet."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = 4 * lengths_to_offsets(pc.list_value_length(ids).to_numpy())
    buffers = offsets.astype(np.int32), ids.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
