"""Classifiers by held-out accuracy, decontamination, sharding and surrogates; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from hoopcast.llm import decontamination, frames, language_id, quality, sharding, surrogates, toxicity
from tests.llm.conftest import documents

SOUNDS = {"aa": "ba be la le mo no ta".split(), "bb": "sch ung ich cht eit kel urz".split(), "cc": "ção ão ñir éla ùso çim ôta".split()}


def _text(rng: random.Random, sounds: list[str], words: int) -> str:
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart(spark, odd):
    rng = random.Random(1)
    labelled = [(_text(rng, SOUNDS[lang], 60), lang) for lang in SOUNDS for _ in range(80)]
    network = language_id.train(*zip(*labelled), steps=150)
    fresh = [(_text(rng, SOUNDS[lang], 200), lang) for lang in SOUNDS for _ in range(20)]
    found, score = language_id.identify(network, [t for t, _ in fresh])
    assert np.mean([a == b for a, (_, b) in zip(found, fresh)]) > 0.95 and score.min() >= 0 and score.max() <= 1
    rows = language_id.predict(documents(spark, odd), network).collect()
    assert len(rows) == len(odd) and sum(r.lang_pred == "und" for r in rows) == sum(not (t or "").strip() for _, t in odd)
    untaught = language_id.learn(documents(spark, []))
    assert language_id.identify(untaught, ["some words"])[0] == ["und"]


def test_toxic_passages_are_found_anywhere(spark, odd):
    rng = random.Random(2)

    def text(toxic: bool, words: int) -> str:
        own = _text(rng, SOUNDS["aa"], words).split()
        for _ in range(3 if toxic else 0):
            own[rng.randrange(len(own))] = rng.choice(["vilething", "nastyword"])
        return " ".join(own)

    network = toxicity.train([(text(k % 2 == 1, 80), k % 2) for k in range(400)], steps=200)
    long = [text(k % 2 == 1, 700) for k in range(40)]
    assert np.mean((toxicity.score(network, long)[0] >= 0.5) == np.arange(40) % 2) > 0.9
    docs = documents(spark, odd)
    assert toxicity.predict(docs, network).count() == len(odd)
    kept = toxicity.acceptable(docs, network)
    assert kept.schema == docs.schema and kept.count() > 0


def test_quality_by_words_and_structure(spark, odd):
    rng = random.Random(3)

    def text(good: bool) -> str:
        return _text(rng, SOUNDS["aa"], 80) if good else " | ".join(["x%%"] * 3 + _text(rng, SOUNDS["aa"], 40).split())

    machine = quality.train([(text(k % 2 == 1), None, k % 2) for k in range(300)], steps=150)
    score = quality.score(machine, [text(k % 2 == 1) for k in range(60)], [None] * 60)[0]
    assert np.mean((score >= 0.5) == np.arange(60) % 2) > 0.95
    assert quality.predict(documents(spark, odd), machine).count() == len(odd)


def test_pairwise_sum_in_linear_time():
    machine = quality.Machine()
    numbers, values = np.array([0, 5, 9, 40]), np.array([0.5, 1.0, 2.0, 0.25], np.float32)
    table = machine.weights["table"]
    direct = values @ table[numbers, 0] + sum(values[a] * values[b] * table[numbers[a], 1:] @ table[numbers[b], 1:]
                                              for a, b in combinations(range(4), 2))
    assert np.isclose(machine.logits([(numbers, values)])[0][0], direct, atol=1e-6)


def test_masks_find_two_substitutions_anywhere():
    for changed in combinations(range(decontamination.WINDOW), 2):
        assert any(not any(mask[c - at:c - at + 1] == "1" for c in changed if c >= at)
                   for mask in decontamination.MASKS for at in range(decontamination.WINDOW - len(mask) + 1))


def test_benchmark_passages(spark, odd):
    rng = random.Random(4)
    item = _text(rng, SOUNDS["bb"], 30)
    edited = item.upper().split()
    edited[5], edited[11], edited[20] = "x", "y!", "z"
    fill = _text(rng, SOUNDS["aa"], 50)
    texts = [(100, f"{fill} {item}. {fill}"), (101, f"{fill}, {' '.join(edited)}"), (102, fill),
             (103, " ".join(item.split()[:9]) + fill), (104, "short item of six words here")]
    docs = documents(spark, odd + texts)
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, None), (4, ""), (5, "Short item, of six words"), (6, "the cat")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.words, r.equal_words) for r in decontamination.overlaps(docs, benchmark).collect()}
    assert found == {(100, 1): (50, 30, 30), (100, 2): (50, 30, 30), (101, 1): (50, 30, 27), (101, 2): (50, 30, 27), (104, 5): (0, 5, 5)}
    clean = decontamination.clean(docs, benchmark)
    assert clean.schema == docs.schema and clean.count() == len(odd) + 2
    assert decontamination.overlaps(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_unnamed_ones(spark):
    docs = documents(spark, [(1, "We saw The Quick, fox! today"), (2, "the quick red fox"), (3, "fox"), (4, None)])
    rows = [(7, "the quick fox"), (None, "the quick fox"), (8, "fox"), (None, None)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")

    def found(*least_words: int) -> set[tuple]:
        return {(r.doc_id, r.item_id, r.first_word, r.words) for r in decontamination.overlaps(docs, benchmark, *least_words).collect()}

    named = {(1, 7, 2, 3), (1, None, 2, 3)}
    assert found() == named
    assert found(1) == named | {(1, 8, 4, 1), (2, 8, 3, 1), (3, 8, 0, 1)}


def test_shards_are_even_and_stable(spark, odd):
    names = [f"s{k}" for k in range(20)]
    before, after = sharding.fill(names, 5003), sharding.fill(names[:-1], 5003)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if b is not None and a != 19) < 0.1 * len(before)
    docs = documents(spark, odd)
    placed = sharding.place(docs, F.col("doc_id"), names, 5003)
    assert placed.columns == [*(c for c in docs.columns if c != "slot"), "slot", "shard"] and placed.count() == len(odd)
    assert all(r.shard == names[before[r.slot]] for r in placed.collect())


def test_surrogates_keep_kind_identity_and_layout(spark, work, odd):
    private = ["Write to ann.07@mail3.example.com or call +1 (988) 555-2485, not (988) 555-2485.",  # all invented
               "ANN.07@mail3.example.com paid with 4111 1111 1111 1111 from 42.144.35.254", "card 4111111111111111, v1.2.3.4.5",
               "Mr. John Smith and Frau Smith; Mrs MARY Jones, Господин Иван Петров. password=abc123def!", "On 2024-03-15 it was 12.5"]
    docs = frames.on_files(documents(spark, odd + [(100 + k, t) for k, t in enumerate(private)]), work)
    rows = surrogates.replace(docs, "key", work).collect()
    assert len(rows) == len(odd) + len(private)
    text = {r.doc_id: r.text for r in rows if r.doc_id and r.doc_id >= 100}
    assert sorted(str(r.text) for r in rows if not r.doc_id or r.doc_id < 100) == sorted(str(t) for _, t in odd)
    mail = re.search(r"([a-z]{3}\.\d\d@\w+\.example) or call \+1 (\(\d{3}\) \d{3}-\d{4}), not (.*)\.$", text[100])
    assert mail[2] == mail[3] and "988" not in mail[2]
    assert mail[1].upper() in text[101].upper()
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", text[101])[0]
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(digits[0::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2]) and (
        sum(digits[0::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    assert card.replace(" ", "") in text[102] and text[102].endswith("v1.2.3.4.5")
    names = re.match(r"Mr\. (\w+) (\w+) and Frau (\w+); Mrs ([A-Z]+) (\w+), Господин ([А-Яа-я]+) ([А-Яа-я]+)\.", text[103])
    assert names[2] == names[3] and "Smith" not in text[103] and "abc123" not in text[103]
    assert text[104] == private[4]


def _replaced(spark, work, texts: list[str]) -> list[str]:
    docs = frames.on_files(documents(spark, list(enumerate(texts))), work)
    return [r.text for r in surrogates.replace(docs, "key", work).orderBy("doc_id").collect()]


def test_secrets_in_either_case_and_of_any_length(spark, work):
    token = "9233a8ec" * 4  # this and the other secrets are made up for the test
    texts = [f'TOKEN = "{token.upper()}"', f"token {token}", f"sum {'0a1b' * 32} end", f"{'C4' * 150}", "PASSWORD=Blue7Horse now"]
    upper, lower, long, longer, password = _replaced(spark, work, texts)
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{32}"', upper) and token.upper() not in upper
    assert lower == f"token {upper[9:-1].lower()}"
    assert re.fullmatch("sum [0-9a-f]{128} end", long) and "0a1b0a1b" not in long
    assert re.fullmatch("[0-9A-F]{300}", longer) and "C4C4C4" not in longer
    assert re.fullmatch(r"PASSWORD=[A-Z][a-z]{3}\d[A-Z][a-z]{4} now", password) and "Blue7Horse" not in password


def test_secrets_of_letters_alone(spark, work):
    texts = ["login password=correcthorse", "token " + "abcdef" * 6, "nothing private"]  # made up for the test
    password, token, plain = _replaced(spark, work, texts)
    assert re.fullmatch("login password=[a-z]{12}", password) and "correcthorse" not in password
    assert re.fullmatch("token [0-9a-f]{36}", token) and "abcdefabcdef" not in token
    assert plain == texts[2]


def test_names_are_replaced_wherever_a_document_repeats_them(spark, work):
    texts = ["Smith rang. Mr. John Smith called. Later Smith paid John's bill, as SMITH's smith said.",  # made up for the test
             "MR. SMITH AND MRS. MARY JONES CAME. LATER JONES AND SMITH PAID.", "Smith and Jones; MS Office", "Mr. Smith's car"]
    mixed, upper, bare, owner = _replaced(spark, work, texts)
    names = re.fullmatch(r"(\w+) rang\. Mr\. (\w+) (\w+) called\. Later (\w+) paid (\w+)'s bill, as ([A-Z]+)'s smith said\.", mixed)
    family, first = names[1], names[2]
    assert (names[3], names[4], names[5], names[6]) == (family, family, first, family.upper()) and "Smith" != family != first != "John"
    loud = re.fullmatch(r"MR\. ([A-Z]+) AND MRS\. ([A-Z]+) ([A-Z]+) CAME\. LATER ([A-Z]+) AND ([A-Z]+) PAID\.", upper)
    assert loud[1] == loud[5] == family.upper() and loud[3] == loud[4] != "JONES" and loud[2] != "MARY"
    assert bare == texts[2] and owner == f"Mr. {family}'s car"


def test_short_benchmark_items_with_substitutions():
    for count in range(decontamination.LEAST_WORDS, decontamination.WINDOW):
        item = [f"w{k}" for k in range(count)]
        block = decontamination.Block([([1], " ".join(item))])
        ids = np.array([0, 0, *(block.known[w] for w in item), 0])
        most = count // 5
        for changed in combinations(range(count), most):
            own = ids.copy()
            own[np.array(changed, int) + 2] = 0
            assert [tuple(r) for r in block.overlaps(own)] == [(1, 2, count, count - most)]
        own[2:2 + most + 1] = 0
        assert not block.overlaps(own)


def test_benchmark_items_in_scripts_without_spaces(spark):
    item = "水在标准大气压下的沸点是多少度"
    docs = documents(spark, [(1, f"问题：{item}？答案"), (2, "今天天气很好我们去公园散步吧大家都很高兴")])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.overlaps(docs, benchmark).collect()] == [(1, 7, 2, 15, 15)]


def test_every_separate_passage_of_an_item_is_listed():
    item = [f"w{k}" for k in range(60)]
    block = decontamination.Block([([1, 4], " ".join(item))])
    ids, other = np.array([block.known[w] for w in item]), np.zeros(20, int)
    for between in (other, other[:0]):
        found = block.overlaps(np.concatenate([ids[:15], between, ids[40:], between, ids[:15]]))
        assert [(r[0], r[3]) for r in found] == [(i, equal) for equal in (15, 20, 15) for i in (1, 4)]
    gap = ids.copy()
    gap[20:40] = 0
    assert [r[0] for r in block.overlaps(gap)] == [1, 4, 1, 4]


def test_passages_of_texts_without_spaces_are_scored_by_themselves():
    rng, network = random.Random(6), toxicity.Network()
    wide, step = toxicity.LENGTH * toxicity.LONGEST, toxicity.STRIDE * toxicity.LONGEST
    text = "".join(rng.choices("абвгдежзиклмнопрст", k=wide + 5 * step))
    passages = [text[k * step:k * step + wide] for k in range(6)]
    alone = toxicity.score(network, passages)[0]
    assert np.isclose(toxicity.score(network, [text])[0][0], alone.max(), atol=1e-6) and np.ptp(alone) > 1e-4


def test_only_real_card_numbers_are_replaced(spark, work):
    """Times, years, book numbers and numbers without a valid check digit stay; all numbers are made up for the test."""
    plain = ["at 1705017600000 ms", "in 2019 2020 2021 2022", "ISBN 978-3-16-148410-0", "run 20240315053000", "no 4111111111111112"]
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005"]
    texts = [*enumerate(plain), *enumerate((f"pay {c} now" for c in cards), 10), (20, "4111111111111112 or 4111111111111111")]
    rows = {r.doc_id: r for r in surrogates.replace(frames.on_files(documents(spark, texts), work), "key", work).collect()}
    assert [(rows[k].text, rows[k].replaced) for k in range(len(plain))] == [(t, 0) for t in plain]
    digits = [re.sub(r"\D", "", rows[k].text) for k in (10, 11, 12)]
    assert len(set(digits)) == 1 and digits[0] != "4111111111111111"
    assert all(c not in rows[k].text and rows[k].replaced == 1 for k, c in enumerate(cards, 10))
    assert re.fullmatch(r"pay \d{4} \d{6} \d{5} now", rows[13].text)
    assert rows[20].text == f"4111111111111112 or {digits[0]}" and rows[20].replaced == 1
