"""Synthetic text generators and small DataFrame builders for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mixlake.operators.frames import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa".split()

# Column names the operators use internally.
CONFLICTING_COLUMN_NAMES = "anchor base component count data head id kept key label node place row score size spans start words".split()


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``count`` random words, grouped into sentences of up to nine words."""
    tokens = words(count, seed, syllables)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose column name collisions."""
    return create_local_df(spark, rows, f"{id_column} bigint, text string").selectExpr(
        "*", *(f"'own' AS {c}" for c in CONFLICTING_COLUMN_NAMES)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return (
        df.select("doc_id", df[name].alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )
