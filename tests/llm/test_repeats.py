"""Test suffix tree and suffix array deduplication against a sliding-window reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.excerpts import AnchorConfig, WordSymbols, find_candidate_excerpts
from gaugeline.llm.queries import deduplicated_bytes, deduplicated_passages
from gaugeline.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSuffixSorter,
    remove_repeated_strings,
)
from gaugeline.llm.suffix_tree import remove_repeated_passages
from gaugeline.plans.index import load_equivalent_sql
from gaugeline.scratch import stored
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import edge_case_texts, random_text, make_text_df, split_words


def mask_to_spans(mask):
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def sliding_windows(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def build_repeat_mask(sequence, length, is_repeat):
    mask = np.zeros(len(sequence), bool)
    for start, window in enumerate(sliding_windows(sequence, length)):
        mask[start : start + length] |= is_repeat(window)
    return mask


def reference_deduplicate_bytes(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = build_repeat_mask(text, length, lambda window: counts[window] > 1)
        yield doc_id, mask, np.frombuffer(text, np.uint8)[~mask].tobytes()


def texts_with_overlapping_repeats(alphabet, separator):
    """Generate short texts from a small alphabet so that repeats overlap in every way."""
    rng = random.Random(6)
    shared = rng.choices(alphabet, k=30)
    texts = (
        rng.choices(alphabet, k=n % 25)
        + shared[n % 7 :] * (n % 3)
        + rng.choices(alphabet, k=9)
        for n in range(120)
    )
    return [(n // 2, separator.join(symbols)) for n, symbols in enumerate(texts)]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=9), st.integers(1, 90)),
        max_size=5,
    )
)
def test_sorted_buckets_concatenate_to_suffix_array(parts):
    text = b"".join(chunk.encode() * repeats for chunk, repeats in parts * 2)
    sorter = BlockwiseSuffixSorter(np.frombuffer(text, np.uint8))
    actual = np.concatenate(list(sorter.sorted_buckets(np.arange(len(text)), 50)))
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_byte_deduplication_matches_reference_on_edge_cases(spark, odd_corpus):
    expected = [
        (
            doc_id,
            len(mask),
            mask.sum(),
            len(mask_to_spans(mask)),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, mask, kept_bytes in reference_deduplicate_bytes(
            edge_case_texts(), 400
        )
    ]
    assert_same_rows(deduplicated_bytes(spark, odd_corpus), expected)


def test_passage_deduplication_matches_sql_on_edge_cases(spark, odd_corpus):
    expected = run_sql(load_equivalent_sql(deduplicated_passages), odd_corpus)
    assert sum(expected["n_removed"].to_pylist()) > 1000
    assert_same_rows(deduplicated_passages(spark, odd_corpus), expected)


def test_byte_deduplication_is_correct_with_extended_prefixes(spark):
    rows = texts_with_overlapping_repeats("aé\0", "")
    result = remove_repeated_strings(
        make_text_df(spark, rows), 14, max_excerpts=5
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), row.kept_bytes) for row in result
    ]
    expected = [
        (i, mask_to_spans(mask), kept_bytes)
        for i, mask, kept_bytes in reference_deduplicate_bytes(rows, 14)
    ]
    assert sorted(actual) == sorted(expected)
    assert all(set(row.text) <= set("aé\0") for row in result)


@pytest.mark.parametrize("length", [1, 9])
def test_passage_deduplication_is_correct_with_extended_prefixes(spark, length):
    rows = texts_with_overlapping_repeats(["a", "ab", "é"], " \n")
    first_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(tuple(split_words(text)), length):
            first_doc_ids.setdefault(window, doc_id)
    expected = []
    for doc_id, text in rows:
        words = tuple(split_words(text))
        mask = build_repeat_mask(
            words, length, lambda window: first_doc_ids[window] < doc_id
        )
        expected.append(
            (doc_id, mask_to_spans(mask), " \n".join(np.array(words)[~mask]))
        )
    result = remove_repeated_passages(
        make_text_df(spark, rows), length, max_leaves=5
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), row.text.rstrip()) for row in result
    ]
    assert sorted(actual) == sorted(expected)


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark):
    rng = random.Random(7)
    passage = random_text(rng, 30)
    docs = make_text_df(
        spark,
        [
            (n, f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}")
            for n in range(300)
        ],
    )
    excerpts = find_candidate_excerpts(
        docs, AnchorConfig(WordSymbols, 20, 5), 25, stored
    )
    leaf_counts = (
        excerpts.select("bucket", "digest").distinct().groupBy("bucket").count()
    )
    assert leaf_counts.groupBy().max("count").first()[0] <= 25
