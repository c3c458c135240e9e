"""Fast computations against plain ones that follow the definition; all inputs are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from hoopcast.llm import decontamination, language_id, sharding, toxicity


def test_convolution_by_lookup():
    network = language_id.Network(["aa", "bb"])
    network.weights["bias"] += np.linspace(-1, 1, len(network.weights["bias"]), dtype=np.float32)
    rows = language_id.windows("Größe, ção and plain words; ".encode() * 20)
    vectors = network.weights["bytes"][rows]
    widths = np.repeat(language_id.WIDTHS, language_id.FILTERS)
    places = language_id.WINDOW - max(language_id.WIDTHS) + 1
    plain = np.zeros((len(rows), len(widths)))
    for n in range(len(rows)):
        for f, width in enumerate(widths):
            weights = network.weights["filters"][:width * language_id.VECTOR, f]
            responses = [vectors[n, at:at + width].ravel() @ weights for at in range(places)]
            plain[n, f] = max(0, max(responses) + network.weights["bias"][f])
    assert np.allclose(network.pooled(rows), plain, atol=1e-4)


def test_shards_claim_their_best_free_slot_in_turn():
    names, slots = ["north", "east", "south"], 101

    def number(part: str, name: str) -> int:
        return int(hashlib.sha256(f"{part}:{name}".encode()).hexdigest()[:16], 16)

    wishes = [[(number("offset", n) + k * (1 + number("skip", n) % (slots - 1))) % slots for k in range(slots)] for n in names]
    assert all(sorted(w) == list(range(slots)) for w in wishes)
    owner: dict[int, int] = {}
    while len(owner) < slots:
        shard = len(owner) % len(names)
        owner[next(s for s in wishes[shard] if s not in owner)] = shard
    assert sharding.fill(names, slots) == [owner[s] for s in range(slots)]


def _plain_overlaps(text: list[str], item: list[str]) -> bool:
    """Whether any 13 aligned words agree in 11 or more."""
    wide = decontamination.WINDOW
    return any(sum(a == b for a, b in zip(text[i:i + wide], item[j:j + wide])) >= 0.8 * wide
               for i in range(len(text) - wide + 1) for j in range(len(item) - wide + 1))


def test_long_items_equal_brute_force():
    rng = random.Random(6)
    words = [f"w{k}" for k in range(400)]
    items = [rng.choices(words, k=rng.randint(13, 30)) for _ in range(12)]
    block = decontamination.Block([([k], " ".join(item)) for k, item in enumerate(items)])
    hits = 0
    for _ in range(150):
        item = rng.choice(items)
        start = rng.randrange(len(item) - 12)
        part = [w if rng.random() > 0.18 else rng.choice(words) for w in item[start:start + rng.randint(12, 20)]]
        text = rng.choices(words, k=rng.randrange(6)) + part + rng.choices(words, k=rng.randrange(6))
        found = {row[0] for row in block.overlaps(np.array([block.known.get(w, 0) for w in text]))}
        assert found == {k for k, own in enumerate(items) if _plain_overlaps(text, own)}
        hits += bool(found)
    assert 20 < hits < 130


def _plain_logit(network: toxicity.Network, words: list[str]) -> float:
    """A window's logit, one word and one gate at a time."""
    w, h = network.weights, toxicity.STATE
    inputs = []
    for word in words:
        hashes, pairs, _ = toxicity.hashed([b"^%b$" % word.encode()])
        vector = np.concatenate([w["words"][hashes[0]], w["pairs"][pairs].mean(axis=0)])
        inputs.append(vector @ w["enter"] + w["shift"])

    def states(entered: list[np.ndarray], again: np.ndarray) -> list[np.ndarray]:
        state, found = np.zeros(h), []
        for x in entered:
            keep = 1 / (1 + np.exp(-(x[:h] + state @ again[:, :h])))
            reset = 1 / (1 + np.exp(-(x[h:2 * h] + state @ again[:, h:2 * h])))
            new = np.tanh(x[2 * h:] + reset * (state @ again[:, 2 * h:]))
            state = keep * state + (1 - keep) * new
            found.append(state)
        return found

    onward = states([x[:3 * h] for x in inputs], w["again"][0])
    back = states([x[3 * h:] for x in inputs][::-1], w["again"][1])[::-1]
    joined = np.array([np.concatenate(pair) for pair in zip(onward, back)])
    weight = np.exp(joined @ w["attend"])
    return float((weight / weight.sum()) @ joined @ w["out"] + w["base"][0])


def _windows(network: toxicity.Network, count: int) -> tuple[list[list[str]], np.ndarray]:
    rng = random.Random(7)
    texts = [["".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(toxicity.LENGTH)] for _ in range(count)]
    return texts, np.array([[network.known[w] for w in text] for text in texts])


def test_recurrent_layers_equal_a_plain_loop():
    network = toxicity.Network()
    texts, rows = _windows(network, 5)
    assert np.allclose(network.logits(rows), [_plain_logit(network, text) for text in texts], atol=1e-4)


def test_gradients_equal_differences():
    network = toxicity.Network()
    texts, rows = _windows(network, 4)
    labels = np.array([1, 0, 0, 1], np.float32)

    def loss() -> float:
        logits = np.array([_plain_logit(network, text) for text in texts])
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    gradients = network.gradients(rows, labels, network.known)
    for name, weights in network.weights.items():
        weights = network.weights[name] = weights.astype(np.float64)
        place = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        before = weights[place]
        weights[place] = before + 1e-4
        above = loss()
        weights[place] = before - 1e-4
        slope = (above - loss()) / 2e-4
        weights[place] = before
        assert np.isclose(gradients[name][place], slope, rtol=0.02, atol=1e-5), name
