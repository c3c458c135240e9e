"""Global numbering without one task, against Python's sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hoopcast.operators import ranking


def test_ranked_and_numbered_match_a_sort(spark, monkeypatch):
    rng = random.Random(5)
    # a third of the rows share one bucket value, to stand for a hot day
    rows = [(i, 0 if i % 3 == 0 else rng.randint(1, 50), rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, day int, x double")
    want = {r[0]: k + 10 for k, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])))}
    order = [F.col("day"), F.col("x"), F.col("id")]
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 400)
    got = {r.id: r.position for r in ranking.ranked(df, order, start=10).collect()}
    assert got == want
    bucketed = ranking.numbered(df, F.col("day"), order, start=10).collect()
    assert {r.id: r.position for r in bucketed} == want
