"""The whole pipeline over a small corpus with planted cases; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import documents

VILE = ["vilething", "nastyword", "foulname"]


def test_planted_documents_go_and_clean_ones_stay(spark, work):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(2, 9))) for _ in range(3000)]

    def text(own: list[str] = words) -> str:
        return " ".join(rng.choices(own, k=80))

    item = text()
    texts = [(k, text() if k % 4 else text(words[:60] + VILE * 10)) for k in range(400)]
    clean = {k for k, _ in texts if k % 4}
    texts += [(1000, texts[1][1].upper()), (1001, texts[2][1].replace(" ", "  ")), (1002, f"{text()} {item} {text()}"),
              (1003, texts[3][1]), (1004, "a short text"), (1005, None), (1006, "")]
    documents(spark, texts).write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0), 1) for k in range(300)], "doc_id long, toxic int, quality int").write.parquet(
        f"{work}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, work).collect()
    exact = {1, 3}  # of equal texts the largest doc_id stays, of near ones the smallest
    assert {p.doc_id for p in pieces} == clean - exact | {1000, 1003, 1004, 1006}
    for doc_id in {p.doc_id for p in pieces}:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc_id)
        assert sum(length for _, length, _ in own) == own[0][2] and own[0][0] == 0
