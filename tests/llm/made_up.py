"""A small synthetic test corpus with random text, known duplicates and edge cases."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeline.llm.documents import WORD_PATTERN
from gaugeline.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from gaugeline.operators.batches import arrow_schema, rows_to_arrow_table
from gaugeline.operators.frames import literal_table

SYLLABLES = {
    "north": ["kor", "vik", "sta", "gul", "brø", "hei", "nor", "ske"],
    "south": ["la", "mi", "ño", "que", "zu", "pe", "cia", "do"],
    "east": ["да", "мир", "ко", "шу", "ве", "лю", "ста", "ни"],
}


def random_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering the duplicates and edge cases operators must handle."""
    rng = random.Random(1)
    passage = random_text(rng, 90)
    footer = random_text(rng, 9)
    duplicate = random_text(rng, 120, "south")
    texts = [
        f"{random_text(rng, rng.randint(0, 80))} {passage} {random_text(rng, 20)}\n"
        + add_typos(rng, footer, i % 4)
        for i in range(12)
    ]
    texts += [
        "\n".join(random_text(rng, 25, lang) for _ in range(4))
        for lang in [*SYLLABLES] * 8
    ]
    texts += [
        duplicate,
        duplicate,
        duplicate.upper(),
        duplicate.replace(" ", " \t\r\n"),
        add_typos(rng, duplicate, 1),
    ]
    texts += [None, "", " \n\t\n", "x", "12 34 !?", "a b c\x1cd\x00e", "ΟΔΟΣ İx é"]
    texts += [
        "spam " * 400,
        "z" * 3000,
        "$$$ buy | now &&& " * 30,
        "<|endoftext|>it's\n\nso\nso\n",
    ]
    texts += [
        f"{(repeated_span := random_text(rng, 70, 'east'))} — {repeated_span}",
        random_text(rng, 30_000),
    ]
    same_id_text = random_text(rng, 100)
    null_id_text = random_text(rng, 100)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    rows += [
        (500, same_id_text),
        (500, same_id_text),
        (500, f"{same_id_text} more"),
        (2**62, passage),
    ]
    return [
        *rows,
        (None, null_id_text),
        (None, duplicate),
        (501, null_id_text),
        (None, None),
    ]


def edge_case_documents() -> list[tuple]:
    sources = ["a", "B", "é", None, "a", "a"]
    languages = ["north", None, "south"]
    return [
        (doc_id, text, languages[i % 3], sources[i % 6], len(text) if text else None)
        for i, (doc_id, text) in enumerate(edge_case_texts())
    ]


def make_text_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def write_corpus(data_dir: Path, documents=(), labels=(), embeddings=()) -> str:
    for table, rows in (
        (DOCUMENTS, documents),
        (LABELS, labels),
        (EMBEDDINGS, embeddings),
    ):
        arrow_table = rows_to_arrow_table(list(rows), arrow_schema(table.schema))
        pq.write_table(arrow_table, table.location(str(data_dir)))
    return str(data_dir)
