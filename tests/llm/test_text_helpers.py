"""Token counts, word hashes, fingerprints and the language model's recursion against plain versions."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from stocksense.llm import contamination, hidden_markov, piecewise, simhash, token_counts, words

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'ll", "é", "1", "23", "_", "!!", "<|endoftext|>", "\xa0", "\x1c", "日本", "🙂", "ing", "²", "\r\n", "x" * 50]


def texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [5, 1 << 16])
def test_token_counts_equal_the_tokenizer(monkeypatch, chunk):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = Tokenizer.from_file(path)
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    with open(path, "rb") as file:
        counter = token_counts.TokenTransducer(file.read())
    for text in texts(1500):
        assert counter.count(text) == len(expected.encode(text, add_special_tokens=False).ids), repr(text)


@pytest.mark.parametrize("piece", [4, 1 << 20])
def test_equal_words_have_equal_hashes(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE", piece)
    sample = [*texts(200), None, "", "Word wORD " * 9]
    hashes, offsets = words.hashed_tokens(*words.text_buffer(pa.array(sample)), words.SPACED)
    plain = [(t or "").encode().lower().split() for t in sample]
    assert np.diff(offsets).tolist() == [len(p) for p in plain]
    names = dict(zip(hashes.tolist(), itertools.chain(*plain)))
    assert [names[h] for h in hashes.tolist()] == list(itertools.chain(*plain))
    assert len(names) == len(set(names.values()))


def test_piecewise_fingerprints_follow_edits():
    draw = random.Random(3)
    text = bytes(draw.choices(range(97, 123), k=5000))
    of = lambda b: piecewise.fingerprint(np.frombuffer(b, np.uint8))
    shared = sum(a == b for a, b in zip(of(text).split(":")[1][:20], of(text[:4000] + b"edit" + text[4000:]).split(":")[1][:20]))
    assert of(text) == of(bytes(text)) and shared == 20
    assert of(b"").startswith("3:") and of(b"a" * 100_000) == of(b"a" * 100_000)


def test_piecewise_signatures_of_texts_that_repeat_a_line():
    draw = random.Random(8)
    for _ in range(40):
        line = bytes(draw.choices(range(97, 123), k=30)) + b"\n"
        size, first, _ = piecewise.fingerprint(np.frombuffer(line * 3000, np.uint8)).split(":")
        assert len(first) >= piecewise.LENGTH // 2 and int(size) >= piecewise.LEAST


def test_thresholds_are_the_cheapest():
    draw = random.Random(5)
    for _ in range(50):
        costs = [sorted(draw.random() for _ in range(3)) for _ in range(3)]
        price = lambda ts: sum(c[t] for c, t in zip(costs, ts) if t >= 0)
        every = [ts for ts in itertools.product((-1, 0, 1, 2), repeat=3) if sum(t + 1 for t in ts) == 3]
        assert price(simhash.cheapest_thresholds(costs, 2)) == pytest.approx(min(map(price, every)))


def test_forward_sums_over_all_paths_and_training_helps():
    draw = np.random.default_rng(2)
    rows = lambda *shape: (x := draw.random(shape) + 0.1) / x.sum(axis=-1, keepdims=True)
    model = hidden_markov.Model(rows(3), rows(3, 3), rows(3, 5).T)
    codes, offsets = draw.integers(0, 5, 9), np.array([0, 4, 4, 9])
    found, _ = hidden_markov.forward(codes, offsets, model)
    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        total = 0.0
        for path in itertools.product(range(3), repeat=b - a):
            p = 1.0
            for t, s in enumerate(path):
                p *= (model.start[s] if t == 0 else model.move[path[t - 1], s]) * model.emit[codes[a + t], s]
            total += p
        assert found[k] == pytest.approx(np.log(total))
    counts = hidden_markov.expected_counts(codes, offsets, model)
    assert counts.emit.sum() == pytest.approx(9) and counts.move.sum() == pytest.approx(7) and counts.start.sum() == pytest.approx(2)
    better = hidden_markov.Model(counts.start / counts.start.sum(), counts.move / counts.move.sum(1, keepdims=True), counts.emit / counts.emit.sum(0))
    assert hidden_markov.forward(codes, offsets, better)[0].sum() > found.sum()


def test_passages_are_those_of_a_full_search():
    draw = random.Random(7)
    vocabulary = [f"w{k}" for k in range(400)]
    say = lambda n: draw.choices(vocabulary, k=n)
    items = [say(n) for n in (3, 14, 30, 59, 30)]
    docs = [say(80) for _ in range(20)]
    for k, doc in enumerate(docs[:15]):  # whole items, and some with their last words or one word in the middle changed
        item = list(items[k % 5])
        if k >= 5:
            item[-1 if k < 10 else len(item) // 2] = "other"
        doc[10 + k : 10 + k] = item
    passages = contamination.Passages(list(range(5)), [" ".join(i) for i in items])
    found = {(t, i): round(s, 9) for t, i, s, _, _ in passages.search(pa.array([" ".join(d).upper() + "." for d in docs]))}
    expected = {}
    for t, doc in enumerate(docs):
        for i, item in enumerate(items):
            width = min(5, len(item))
            cut = lambda ws: contamination.Counter(tuple(ws[k : k + width]) for k in range(len(ws) - width + 1))
            best = max(contamination.similarity(cut(doc[a : a + len(item)]), cut(item)) for a in range(len(doc) - len(item) + 1))
            if best >= 0.8:
                expected[t, i] = round(best, 9)
    assert found == expected and len(expected) >= 8
