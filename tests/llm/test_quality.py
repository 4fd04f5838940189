"""Test quality metrics against a pure-Python reference, and host-level filtering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from gaugeline.llm.quality import (
    QUALITY_METRICS,
    Rule,
    apply_host_rules,
    extract_domain,
    host_failure_rates,
    measure_quality,
)
from gaugeline.llm.queries import host_quality_verdicts
from gaugeline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.made_up import edge_case_texts, random_text, split_words


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated),
        failed,
    )


def test_metrics_match_reference(spark, odd_corpus):
    result = host_quality_verdicts(spark, odd_corpus)
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in edge_case_texts()
    ]
    assert_same_rows(result.select("doc_id", *QUALITY_METRICS, "base_failed"), expected)
    assert result.where("kept = base_failed").isEmpty()


def test_high_failure_rate_drops_large_host_but_not_small_host(spark):
    rng = random.Random(2)

    def make_pages(url, n_good, n_bad):
        return [
            (url, random_text(rng, 60) + " $" * 20 * (n < n_bad))
            for n in range(n_good + n_bad)
        ]

    rows = [
        page
        for n in range(20)
        for page in make_pages(f"http://site{n}.example/", 19, 1)
    ]
    rows += make_pages("https://WWW.spam.example/a", 10, 150)
    rows += make_pages("http://m.spam.example:80/", 10, 150)
    rows += (
        make_pages("http://tiny.example/", 0, 1)
        + make_pages(None, 0, 60)
        + make_pages("not a url", 1, 0)
    )
    docs = literal_table(spark, rows, "url string, text string").withColumn(
        "doc_id", lit(1)
    )
    result = apply_host_rules(measure_quality(docs), extract_domain("url"))
    dropped = result.where("NOT kept").groupBy(extract_domain("url")).count().collect()
    assert [tuple(row) for row in dropped] == [("spam.example", 320)]
    assert result.count() == len(rows)


def test_beta_prior_is_estimated_from_hosts(spark):
    rng = random.Random(3)
    rates = [rng.betavariate(2, 8) for _ in range(1500)]
    rows = [
        (str(host), rng.random() < rate)
        for host, rate in enumerate(rates)
        for _ in range(rng.randint(1, 40))
    ]
    metrics_df = literal_table(spark, rows, "source string, bad boolean")
    for row in host_failure_rates(
        metrics_df, rules=[Rule("bad", "bad", 0.5)]
    ).collect():
        assert row.shrunk_rate == pytest.approx(
            (row.failures + 2) / (row.documents + 10), abs=0.02
        )
