"""Test toxicity scoring on held-out labels and obfuscated text. Insults are synthetic test data."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from gaugeline.llm import deobfuscation, toxicity
from gaugeline.llm.deobfuscation import fit_character_model
from gaugeline.llm.queries import fit_and_score_toxicity, toxicity_scores
from gaugeline.llm.tables import LABELS, is_held_out
from gaugeline.llm.toxicity import fit_toxicity_model, score_toxicity
from gaugeline.operators.frames import literal_table
from tests.llm.made_up import random_text, make_text_df

INSULTS = ["idiot", "stupid", "worthless", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "w0r7h1355": "worthless",
    "l o s e r": "loser",
    "i.d.i.o.t!": "idiot!",
    "s-t-u-p-1-d": "stupid",
    "stuuuuupiiid": "stupid",
    "worthlessssss": "worthless",
    "id iot": "idiot",
    "l 0 5 3 r": "loser",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(11)
    insults = [
        " ".join(rng.sample(INSULTS, 2)) if n % 8 == 0 else "" for n in range(1200)
    ]
    rows = [
        (n, f"{random_text(rng, 30)} {words} {random_text(rng, 30)}")
        for n, words in enumerate(insults)
    ]
    labels = [
        (n, int(bool(words) != (n % 101 == 1))) for n, words in enumerate(insults)
    ]
    return make_text_df(spark, rows), literal_table(
        spark, labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(*labelled, max_labelled=1000)


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain = ["", "kor 2024, (vik) sta!", "korvik " * 40 + "gul", "привет 世界"]
    texts = [*(f"korvik {word} stagul" for word in OBFUSCATED_INSULTS), *plain]
    expected = [
        *(f"korvik {word} stagul" for word in OBFUSCATED_INSULTS.values()),
        *plain,
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == expected
    assert [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ] == expected


def test_restores_obfuscated_words_made_of_known_ngrams(spark):
    rng = random.Random(16)
    # Every 4-gram of the obfuscated words occurs in some rare word.
    rare_words = ["loot", "aloos", "moose", "poser", "stu", "pid"]
    words = ["loser", "stupid"] * 1500 + rare_words + random_text(rng, 100).split()
    char_model = fit_character_model(make_text_df(spark, [(0, " ".join(words))]))
    assert char_model.restore(pa.array(["looser", "stu pid"])).to_pylist() == [
        "loser",
        "stupid",
    ]


def test_restore_matches_full_text_decoding(model):
    rng, texts = random.Random(17), []
    for _ in range(2000):
        text = f"{random_text(rng, 2)} {rng.choice(INSULTS)} {random_text(rng, 2)}"
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice([" ", " ", text[pos], ", ", "-", "1", "?"])
                + text[pos:]
            )
        texts.append(
            " ".join(word for word in text.split() if any(map(str.isalpha, word)))
        )
    char_model = model.characters
    texts = pa.array(texts)
    assert (
        char_model.restore(texts).to_pylist() == char_model._decode(texts).to_pylist()
    )


def test_decode_step_count_does_not_depend_on_text_length(model, monkeypatch):
    call_counts = []
    original_run_heads = deobfuscation.run_heads

    def run_heads_spy(*columns):
        call_counts[-1] += 1
        return original_run_heads(*columns)

    monkeypatch.setattr(deobfuscation, "run_heads", run_heads_spy)
    for repeats in (2, 300):
        call_counts.append(0)
        decoded = model.characters._decode(
            pa.array([" ".join(["korvik 1d10t stagul"] * repeats)])
        )
        assert decoded.to_pylist() == [" ".join(["korvik idiot stagul"] * repeats)]
    assert call_counts[0] == call_counts[1]


def test_restores_word_boundaries_in_long_letter_spaced_phrases(model):
    rng = random.Random(18)
    phrases = [rng.choices(INSULTS, k=40) for _ in range(20)]
    restored = model.characters.restore(
        pa.array([" ".join("".join(words)) for words in phrases])
    )
    assert restored.to_pylist() == [" ".join(words) for words in phrases]


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    assert set(model.terms) == set(INSULTS)
    long_text = random_text(random.Random(12), 20_000)
    toxic = [f"{long_text} {word} kor {word}" for word in OBFUSCATED_INSULTS]
    clean = [long_text, None, "", "!" * 500, "a " * 500]
    scored_df = score_toxicity(
        make_text_df(spark, list(enumerate(toxic + clean))), model
    )
    predictions = [
        row.predicted
        for row in scored_df.select("doc_id", "predicted").sort("doc_id").collect()
    ]
    assert predictions == [1] * len(toxic) + [0] * len(clean)


@pytest.fixture(scope="module")
def ambiguous(spark):
    """Return labelled texts: five use "rat" as an insult, eight long clean ones mention it once.

    One harmless text is mislabelled as toxic and has many duplicates.
    """
    rng = random.Random(13)
    toxic = [" rat ".join(random_text(rng, 15) for _ in range(5)) for _ in range(5)]
    toxic += [f"idiot {random_text(rng, 60)} idiot" for _ in range(30)] + [
        "buy now " * 9
    ] * 20
    clean = [f"{random_text(rng, 2000)} rat" for _ in range(8)] + [
        random_text(rng, 60) for _ in range(300)
    ]
    docs = make_text_df(spark, list(enumerate(toxic + clean)))
    return docs, docs.select("doc_id", (col("doc_id") < len(toxic)).alias("toxic"))


def test_ambiguous_term_is_scored_by_density_regardless_of_text_length(
    spark, ambiguous
):
    model = fit_toxicity_model(*ambiguous)
    rng = random.Random(14)
    assert set(model.terms) == {"idiot", "rat"}
    dense = [
        " rat ".join(random_text(rng, 50) for _ in range(parts))
        for parts in (5, 100, 2000)
    ]
    sparse = [
        " rat ".join(random_text(rng, 5000) for _ in range(parts)) for parts in (2, 20)
    ]
    scored_df = score_toxicity(
        make_text_df(spark, list(enumerate(dense + sparse))), model
    )
    assert {row.doc_id for row in scored_df.where("predicted = 1").collect()} == {
        0,
        1,
        2,
    }


def test_model_does_not_depend_on_partitioning(ambiguous, configure):
    docs, labels = ambiguous
    first = fit_toxicity_model(docs.coalesce(1), labels)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    second = fit_toxicity_model(docs.repartition(5), labels)
    assert first.terms == second.terms and list(first.coefficients) == list(
        second.coefficients
    )


def test_term_selection_is_robust_to_near_duplicates_of_long_toxic_text(
    spark, labelled
):
    rng, (docs, labels) = random.Random(15), labelled
    long_text = " ".join("".join(rng.sample(ascii_lowercase, 9)) for _ in range(800))
    duplicates = make_text_df(
        spark, [(n, f"{long_text} idiot {n}") for n in range(2000, 3000)]
    )
    duplicate_labels = duplicates.select("doc_id", lit(1).alias("toxic"))
    terms = set(
        fit_toxicity_model(docs.union(duplicates), labels.union(duplicate_labels)).terms
    )
    # Allow one extra term for the duplicated text itself, which is always labelled toxic.
    assert terms >= set(INSULTS) and len(terms - set(INSULTS)) <= 1


def test_terms_do_not_depend_on_fetch_size(labelled, model, monkeypatch):
    monkeypatch.setattr(toxicity, "FETCHED_TERMS", 2)
    refitted_model = fit_toxicity_model(*labelled, max_labelled=1000)
    assert list(refitted_model.terms.items()) == list(model.terms.items())


def test_held_out_labels_do_not_leak_into_training(labelled):
    docs, labels = labelled
    only_held_out = labels.withColumn(
        "toxic", when(is_held_out(), col("toxic")).otherwise(0)
    )
    assert fit_and_score_toxicity(docs, only_held_out).where("score > 0.01").isEmpty()


def test_held_out_f1_score(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    scored_df = toxicity_scores(spark, data_dir).where("held_out")
    rows = scored_df.join(LABELS.read(spark, data_dir), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert (
        2 * true_positives >= 0.7 * sum(row.predicted + row.toxic for row in rows) > 0
    )
