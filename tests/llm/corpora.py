"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeward.frames import create_local_df

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu é ñu ößa".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "Two WORDS",
    "\n\n",
    "naïve 東京 🙂 x y\x1cz\x00",
    "a" * 1000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic pseudo-random words. Different seeds are unlikely to share word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` rows with ``n_partitions`` partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def add_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' own column names, plus one with a dot in its name."""
    default_names = [
        "row",
        "start",
        "size",
        "count",
        "score",
        "kept",
        "variant",
        "group",
        "label",
        "a.b",
    ]
    return docs.withColumns(
        dict.fromkeys([*default_names, *extra_names], lit("unrelated"))
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
