"""Test language identification on held-out documents and mixed texts with known proportions."""

import random
import zlib

import pytest

from gaugeline.llm.language import fit_language_model, identify_languages
from gaugeline.llm.queries import document_languages
from gaugeline.llm.tables import DOCUMENTS
from gaugeline.operators.frames import literal_table
from tests.llm.made_up import SYLLABLES, random_text, make_text_df, write_corpus


def test_held_out_accuracy(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    rows = (
        document_languages(spark, data_dir)
        .join(DOCUMENTS.read(spark, data_dir), "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(held_out_correct) >= 0.97 * len(held_out_correct) > 0
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(9)
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(30)]
    rows = [
        (
            doc_id,
            random_text(rng, 40, lang := "south" if is_held_out else "north"),
            lang,
            None,
            None,
        )
        for doc_id, is_held_out in enumerate(held_out)
    ]
    result = (
        document_languages(spark, write_corpus(tmp_path, rows)).sort("doc_id").collect()
    )
    assert [row.held_out for row in result] == held_out
    assert {row.lang_pred for row in result} == {"north"}


def test_detects_languages_and_their_proportions(spark):
    rng = random.Random(10)
    examples = [(random_text(rng, 300, lang), lang) for lang in SYLLABLES] + [
        ("1", "none"),
        ("x", None),
    ]
    model = fit_language_model(
        literal_table(spark, examples, "text string, lang string")
    )
    mixtures = [
        {"north": 200},
        {"south": 140, "east": 60},
        {"north": 100, "south": 60, "east": 40},
        {"north": 499, "east": 1},
        {"east": 1},
    ]
    texts = [
        " ".join(random_text(rng, n, lang) for lang, n in word_counts.items())
        for word_counts in mixtures
    ]
    docs_df = make_text_df(spark, list(enumerate([*texts, None, "", "12 + 3́"])))
    rows = identify_languages(docs_df, model).sort("doc_id").collect()
    for word_counts, row in zip(mixtures, rows):
        total = sum(word_counts.values())
        expected_shares = {
            lang: n / total for lang, n in word_counts.items() if n > total / 100
        }
        assert row.lang_shares == pytest.approx(expected_shares, abs=0.03)
        assert row.lang_pred == max(expected_shares, key=expected_shares.get)
    assert [row[2:] for row in rows[len(mixtures) :]] == [("und", 0.0, {})] * 3
