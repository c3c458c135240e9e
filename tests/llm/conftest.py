"""Small documents with every kind of odd row; texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from hoopcast import session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_file_ string, slot int"
"""The columns of documents, and two whose names the operators use themselves."""


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    rows = [(i, t, None if k % 3 == 0 else "en", None, None if k % 2 else 7, "own", k) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def work(spark) -> str:
    return session.new_work_dir(spark, "test")


@pytest.fixture(scope="session")
def odd() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, repeated rows and ids, ties."""
    long = " ".join(f"word{k * k % 977} and" for k in range(30_000))
    return [(1, "The cat sat."), (2, "the CAT sat."), (2, "the CAT sat."), (3, None), (4, ""), (5, " \n "), (None, "lost"),
            (None, None), (6, long), (7, long + " end"), (8, "ÉCOLE École"), (9, "École École"), (10, "École École"), (11, "a  b\t c")]
