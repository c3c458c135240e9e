"""What the classifiers may learn from; texts and labels are made up for the tests."""

from __future__ import annotations

import zlib

from hoopcast.llm import learning
from tests.llm.conftest import documents


def test_held_out_labels_are_never_learned_from(spark):
    texts = [(k, f"text {k}") for k in range(60)] + [(60, None), (None, "unnamed"), (61, "long " * 100)]
    docs = documents(spark, texts)

    def learned(held_out_label: int) -> list[tuple]:
        labels = [(k, held_out_label if zlib.crc32(str(k).encode()) % 4 == 2 else k % 2) for k in range(62)]
        labels += [(None, 1), (4, 1), (5, None), (999, 1)]
        return learning.labelled(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic", 4, 2, 1000, 400)

    want = {(text or "", max(k % 2, k == 4)) for k, text in texts[:61] if zlib.crc32(str(k).encode()) % 4 != 2}
    assert set(learned(0)) == want and learned(0) == learned(1)
