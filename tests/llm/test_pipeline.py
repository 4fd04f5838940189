"""Test the corpus pipeline stages on synthetic cases. The insult is synthetic test data."""

import random
from collections import Counter

import corpus_pipeline
from gaugeline.llm.tables import DOCUMENTS
from gaugeline.scratch import stored
from tests.llm.made_up import edge_case_documents, random_text, write_corpus
from tests.llm.test_odd_input import with_clashing_columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    texts = {
        n: random_text(rng, 60) + " nitwit" * (n % 10 == 0) for n in range(1000, 1200)
    }
    labels = [(n, 1, int(n % 10 == 0)) for n in texts]
    texts[2001] = f"{texts[1001]}.\n{(unique_line := random_text(rng, 60))}"
    texts[2002] = texts[1002].replace(" ", "  ")
    rows = [(n, text, "north", "ab"[n % 2], len(text)) for n, text in texts.items()]
    data_dir = write_corpus(tmp_path, rows + edge_case_documents(), labels)

    docs = with_clashing_columns(DOCUMENTS.read(spark, data_dir))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = stored(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.encode_tokens
        results.append(docs.collect())
    filtered, trimmed, deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )

    assert set(texts) - set(filtered) == set(range(1000, 1200, 10))
    assert (
        filtered.total() == len(rows) - 20 + len(edge_case_documents())
        and trimmed == filtered
    )
    (trimmed_doc,) = (row for row in results[1] if row.doc_id == 2001)
    assert (trimmed_doc.text, trimmed_doc.n_chars) == (unique_line, len(unique_line))
    assert set(texts) & set(trimmed) - set(deduped) == {2002} and deduped[500] == 1
    assert set(mixed) <= set(deduped) and max(mixed[n] for n in texts) == 2
    assert encoded == mixed and all(
        row.n_tokens == len(row.token_ids) for row in results[4]
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
