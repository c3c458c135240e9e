"""Token ids, token files and packing: exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoopcast.llm import packing, token_files, wordpieces
from tests.llm.conftest import documents

KINDS = [("word_bpe_49k.json", "dropped"), ("byte_bpe_50k.json", "kept")]
HARD = ["", " ", "a  b", "\ta b \n c ", "x ", " x", "It's don't, 12,000.5!", "ŒUVRE éa ́x İstanbul ΣΑΣ. ﬁ", "H̱ ẖ",
        "a<|endoftext|>b <|endoftext|>", "日本語 テキスト。 😀!", "a\x1cb \x1fc d", "%%% the,### | end|", "snake_case' 'quoted'"]


@pytest.mark.parametrize("name,spaces", KINDS)
def test_ids_equal_those_of_whole_texts(name, spaces, odd):
    encoder = wordpieces.TextEncoder(wordpieces.vocabulary(name), spaces)
    for text in HARD + [t for _, t in odd if t]:
        assert encoder.encode(text) == encoder.whole(text), text[:50]


def _ids(name: str, text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(wordpieces.vocabulary(name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_token_files_give_back_every_document(spark, work, odd):
    token_files.write(documents(spark, odd), work, wordpieces.vocabulary(KINDS[0][0]), "dropped", 1)
    rows = sorted(token_files.documents(spark, work).collect(), key=lambda r: r.start)
    names = [r.doc_id for r in rows]
    assert names == sorted((i for i, _ in odd), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    expected = sorted((str(i), zlib.crc32(_ids(KINDS[0][0], t).tobytes())) for i, t in odd)
    assert sorted((str(r.doc_id), r.ids_crc32) for r in rows) == expected


def test_token_files_of_no_documents(spark, work):
    token_files.write(documents(spark, []), work, wordpieces.vocabulary(KINDS[0][0]), "dropped", 1)
    assert token_files.documents(spark, work).count() == 0


def test_packing_puts_each_token_in_one_place(spark):
    texts = [(k, "word " * (k * 37 % 900)) for k in range(150)] + [(500, None), (501, "")]
    rows = packing.pack(documents(spark, texts), wordpieces.vocabulary(KINDS[1][0]), "kept", 1, 256).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(whole.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
        assert r.doc_tokens == len(_ids(KINDS[1][0], dict(texts)[r.doc_id]))
    assert whole == {i: _ids(KINDS[1][0], t).tobytes() for i, t in texts}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    unused = sum(256 - n for n in sequences.values() if n & (n - 1))
    assert unused < 0.02 * sum(sequences.values())


def test_cuts_add_up():
    for tokens in range(1, 5000):
        lengths = packing.cuts(tokens, 2048)
        assert sum(lengths) == tokens and min(lengths) > 0
    assert packing.pack is not None and packing.cuts(0, 2048) == []
