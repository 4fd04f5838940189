"""Test the edit-distance join on lines against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_digest

from gaugeline.llm import lines
from gaugeline.llm.edit_distance import BandedDistance
from gaugeline.llm.lines import (
    distinct_lines,
    remove_duplicate_lines,
    find_similar_line_pairs,
)
from gaugeline.llm.queries import deduplicated_lines
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    add_typos,
    edge_case_texts,
    random_text,
    make_text_df,
    split_words,
)


def reference_edit_distance(left, right, limit):
    """Return the edit distance, capped at `limit + 1`."""
    if abs(len(left) - len(right)) > limit:
        return limit + 1
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if first_mismatch is None:
        return abs(len(left) - len(right))
    left, right = left[first_mismatch:], right[first_mismatch:]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return 1 + min(
        reference_edit_distance(*suffixes, limit - 1) for suffixes in suffix_pairs
    )


def reference_deduplicate_lines(rows, max_edits, min_chars):
    def sort_key(row):
        digest = xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is None, row[0], int.from_bytes(digest, signed=True)

    doc_id_by_line, results = {}, {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        output_lines = []
        num_lines = 0
        num_exact = 0
        source_ids = []
        for line in (text or "").split("\n"):
            if not split_words(line):
                output_lines.append(line)
                continue
            num_lines += 1
            if line in doc_id_by_line:
                num_exact += 1
                continue
            matching_ids = [
                source_id
                for seen_line, source_id in doc_id_by_line.items()
                if min(len(line), len(seen_line)) >= min_chars
                and reference_edit_distance(line, seen_line, max_edits) <= max_edits
            ]
            source_ids += matching_ids[:1]
            output_lines += [line] * (not matching_ids)
            doc_id_by_line[line] = doc_id
        near_doc_ids = sorted(set(source_ids) - {None})
        results[doc_id, text] = (
            doc_id,
            num_lines,
            num_exact,
            len(source_ids),
            near_doc_ids,
            "\n".join(output_lines),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 5])
def test_banded_distance_is_exact_up_to_its_limit(limit):
    rng = random.Random(limit)
    base_texts = [
        "".join(rng.choices("xé", k=rng.choice([0, 1, 3, 9, 63, 64, 130])))
        for _ in range(300)
    ]
    base_texts += [random_text(rng, rng.randint(1, 60)) for _ in range(200)] + [
        "x" * 200
    ] * 50
    strings = [
        add_typos(rng, base, rng.randint(0, limit + 1))
        for base in base_texts
        for _ in range(2)
    ]
    indices = np.arange(len(strings) - 1)
    distance = BandedDistance(pa.array(strings), limit)
    actual = distance.between(indices, indices + 1)
    assert set(indices[actual <= limit]) <= set(
        distance.plausible(indices, indices + 1)[0]
    )
    assert actual.tolist() == [
        reference_edit_distance(*strings[i : i + 2], limit) for i in indices
    ]


def test_edge_case_corpus_matches_reference(spark, odd_corpus):
    expected = reference_deduplicate_lines(edge_case_texts(), 2, lines.MIN_CHARS)
    assert sum(row[3] for row in expected) > 3
    assert_same_rows(deduplicated_lines(spark, odd_corpus), expected)


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "max_bucket"), [(3, 0, 1000), (1, 3, 8), (2, 0, 12)]
)
def test_finds_all_matches_with_oversized_buckets_and_short_lines(
    spark, max_edits, min_chars, max_bucket
):
    rng = random.Random(max_edits)
    base = random_text(rng, 12)
    input_lines = [add_typos(rng, base, rng.randint(0, 4)) for _ in range(90)]
    input_lines += [
        f"page {rng.randint(0, 3000)} of the same long manual" for _ in range(90)
    ]
    input_lines += ["".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)]
    rng.shuffle(input_lines)
    rows = [(doc_id, "\n".join(input_lines[doc_id::40])) for doc_id in range(40)]
    result_df = remove_duplicate_lines(
        make_text_df(spark, rows), max_edits, min_chars=min_chars, max_bucket=max_bucket
    )
    columns = "doc_id", "n_lines", "n_exact", "n_near", "near_doc_ids", "text"
    assert_same_rows(
        result_df.select(*columns),
        reference_deduplicate_lines(rows, max_edits, min_chars),
    )


def test_join_finds_all_pairs_including_very_long_lines(spark):
    rng = random.Random(16)
    input_lines = [
        add_typos(rng, base, 2)
        for base in (random_text(rng, 5), random_text(rng, 3000))
        for _ in range(15)
    ]
    rows = list(enumerate(dict.fromkeys(input_lines)))
    pairs_df = find_similar_line_pairs(make_text_df(spark, rows)).select(
        "earlier.doc_id", "later.doc_id"
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(rows, 2)
        if reference_edit_distance(a[1], b[1], 2) <= 2
    ]
    assert sorted(pairs_df.collect()) == [(a[0], b[0]) for a, b in expected_pairs] != []


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    bucket_sizes = []
    original_map_buckets = lines.map_buckets

    def record_bucket_sizes(bucketed_df, *args, **kwargs):
        bucket_sizes.extend(
            row["count"] for row in bucketed_df.groupBy("bucket").count().collect()
        )
        return original_map_buckets(bucketed_df, *args, **kwargs)

    monkeypatch.setattr(lines, "map_buckets", record_bucket_sizes)
    rows = [
        (doc_id, f"all rights reserved, notice {rng.getrandbits(60):015x}, see terms")
        for doc_id in range(3000)
    ]
    result_df = distinct_lines(
        make_text_df(spark, [*rows, (3000, rows[7][1] + "!")]), max_bucket=100
    )
    assert [
        row.similar_to.doc_id
        for row in result_df.where("similar_to IS NOT NULL").collect()
    ] == [7]
    assert max(bucket_sizes) <= 100 and sum(
        size**2 for size in bucket_sizes
    ) < 10 * len(rows)
