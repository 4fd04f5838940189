"""Test BPE encoding and decoding against the `tokenizers` library and for lossless round trips."""

import json
import os
import random
import re
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.bpe import Tokenizer, decode, encode
from gaugeline.llm.merges import MAX_SHORT_WORD
from gaugeline.llm.queries import WORD_VOCABULARY, token_round_trips
from tests.compare import assert_same_rows
from tests.llm.made_up import edge_case_texts, make_text_df

BYTE_VOCABULARY = "byte_bpe_50k.json"


def location(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def assert_like_library(request):
    tokenizer = Tokenizer(location(request.param))
    reference = tokenizers.Tokenizer.from_file(location(request.param))

    def assert_matches_reference(texts):
        ids = tokenizer.encode(pa.array(texts, pa.string()))
        for text, actual_ids, decoded in zip(
            texts, ids.to_pylist(), tokenizer.decode(ids).to_pylist()
        ):
            assert (
                actual_ids == reference.encode(text, add_special_tokens=False).ids
            ), ascii(text)
            assert decoded == reference.decode(actual_ids, skip_special_tokens=False)

    return assert_matches_reference


def test_matches_reference_on_basic_multilingual_plane(assert_like_library):
    characters = re.sub("[\ud800-\udfff]", "", "".join(map(chr, range(0x10000))))
    assert_like_library([f"A{c}̣{c} 1{c}{c}." for c in characters])


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text() | st.text("aeΣİ's \n\x1c\x85́<|>1.")))
def test_matches_reference_on_arbitrary_texts(assert_like_library, texts):
    assert_like_library(texts)


def test_matches_reference_on_long_words_and_added_tokens(assert_like_library):
    rng = random.Random(8)
    lengths = [MAX_SHORT_WORD - 1, MAX_SHORT_WORD, MAX_SHORT_WORD + 1, 5000]
    long_words = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "!?", "ethinär")
    ]
    assert_like_library(
        [*long_words, "a<|endoftext|><|startoftext|> <|ENDOFTEXT|>", "<|endoftext|>"]
    )


def test_edge_case_corpus_digests_match_reference(spark, odd_corpus):
    reference = tokenizers.Tokenizer.from_file(location(WORD_VOCABULARY))
    expected = []
    for doc_id, text in edge_case_texts():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert_same_rows(token_round_trips(spark, odd_corpus), expected)


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = Tokenizer(location(BYTE_VOCABULARY))
    decoded_df = decode(
        encode(make_text_df(spark, edge_case_texts()), tokenizer), tokenizer
    )
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in edge_case_texts()],
    )
    assert tokenizer.decode(
        pa.array([[64, None, -1, 10**6, 65], []])
    ).to_pylist() == ["ab", ""]


def test_rejects_unsupported_settings(tmp_path):
    spec = json.loads(Path(location(WORD_VOCABULARY)).read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        Tokenizer(str(tmp_path / "other.json"))
