"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Edge cases, including null, empty and whitespace-only text, a very long word, and mixed Unicode scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a" * 30_000,
    "Straße ΟΔΟΣ İstanbul 東京タワー é 🏁🏁 no break \x00 nul\x1f",
    "be " * 400,
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return docs.withColumns({name: F.lit("mine") for name in names})


def words(rng: random.Random, count: int) -> list[str]:
    syllables = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "zu")
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def replace_random_words(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
