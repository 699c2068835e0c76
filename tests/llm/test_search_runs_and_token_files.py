"""Ranked search, runs of repeated words and token files against plain versions.  All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from stocksense.llm import lexical_search, repetitions, token_files

SCHEMA = "doc_id long, text string, lang string, rank int, score string, start string, ids string"
WORDS = "the of and house River river's stone, light... Winter ÉCOLE école 12 x-ray letter\tgarden".split(" ")


def table(spark, texts):
    """Rows with the given (id, text) and other columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None, 1, "s", "b", "c") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd():
    """Null ids and texts, an empty and a long text, copies, and repeated rows."""
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    rows = [(k * 7 % 50, text(draw.randint(1, 80))) for k in range(50)]
    rows += [(100, rows[3][1]), (101, ""), (102, None), (103, text(20_000)), (None, text(30)), (None, None), rows[5], (104, " \n"), (105, "?!")]
    return rows


def test_search_equals_scoring_every_document(spark, odd, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    monkeypatch.setattr(lexical_search, "TREE", 150)
    monkeypatch.setattr(lexical_search, "QUERIES", 4)  # several passes over the documents
    items = [(1, "winter river"), (2, "the the of letter"), (2, "école ÉCOLE"), (3, None), (4, "..."), (None, "garden x 12"), (6, "unknown")]
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counted = [(i, terms(t)) for i, t in odd]
    n = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    expected = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            s = sum(k * weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, k in terms(text).items() if c[t])
            if s > 0:
                scores.append((-s, i is None, i or 0, i))
        expected += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda r: r[:3])[:10], 1)]
    found = lexical_search.search(table(spark, odd), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr) and len(expected) == 40


def test_search_without_documents_or_items(spark, odd):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.search(table(spark, []), items).count() == 0
    assert lexical_search.search(table(spark, odd), items.limit(0)).count() == 0


def test_bounds_are_never_below_a_score():
    draw = np.random.default_rng(5)
    sizes = draw.integers(1, 9, 600)
    terms = np.concatenate([np.sort(draw.choice(40, n, replace=False)) for n in sizes])
    values = draw.integers(1, 10**6, len(terms))
    starts = np.arange(0, 60, 3)
    queries = lexical_search.Queries(starts, np.concatenate([draw.choice(40, 3, replace=False) for _ in starts]), draw.integers(1, 30_000, 60))
    tree = lexical_search.BallTree(sizes, terms, values, 40, queries)
    for k in range(len(starts)):
        weights = np.zeros(40, np.int64)
        weights[queries.terms[k * 3 : k * 3 + 3]] = queries.weights[k * 3 : k * 3 + 3]
        for node, (_, at, t, v) in tree.leaves.items():
            assert np.add.reduceat(v * weights[t], at).max() <= tree.bounds[node][k]


def runs_of(words):
    """All runs by their definition: start, length, period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > k and end - k + q >= max(6, 4 * q):
                found.setdefault((k, end - k + q), q)
            k = max(end, k + 1)
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_a_full_search():
    draw, total = random.Random(1), 0
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 6)):
            words = draw.choices(range(draw.choice([1, 2, 3, 9])), k=draw.randint(0, 60))
            if len(words) > 8 and draw.random() < 0.5:
                a, p = draw.randint(0, len(words) // 3), draw.randint(1, len(words) // 4 + 1)
                words = words[:a] + [words[a + (k - a) % p] for k in range(a, len(words))]
            texts.append(words)
        found = repetitions.find_runs(np.array(sum(texts, []), np.int32), np.array([len(t) for t in texts]))
        assert found.tolist() == [[t, *run] for t, words in enumerate(texts) for run in runs_of(words)]
        total += len(found)
    assert total > 300


def test_repetitions_of_texts(spark, odd, monkeypatch):
    rows = [*odd, (200, "so  on\nand on and on and on and on and on. end"), (201, "a " * 3000), (202, "é b é b é b é b é b")]
    found = repetitions.find_repetitions(table(spark, rows)).collect()
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 5000 else []
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        expected.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    plain = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found]
    short = lambda results: sorted((r for r in results if r[1] < 5000), key=repr)
    assert short(plain) == short(expected) and len(plain) == len(rows)
    assert {r.doc_id: r.collapsed for r in found if r.doc_id in (200, 201, 202)} == {200: "so on and on. end", 201: "a", 202: "é b"}
    assert repetitions.find_repetitions(table(spark, [])).count() == 0


def test_grammars_give_any_range_of_ids():
    draw = random.Random(2)
    for _ in range(100):
        ids = np.array(draw.choices(range(draw.choice([1, 2, 5, 50])), k=draw.randint(0, 3000)), np.uint32)
        grammar = token_files.compress(ids, draw.choice([4, 8]))
        assert grammar.read().tolist() == ids.tolist()
        for _ in range(5):
            start, count = draw.randint(0, len(ids) + 2), draw.randint(0, 50)
            assert grammar.read(start, count).tolist() == ids[start : start + count].tolist()
    repeated = np.tile(np.arange(100, dtype=np.uint32), 500)
    assert len(token_files.compress(repeated).symbols) < 100


def test_whole_shards_are_read_by_writing_out_each_rule_once(monkeypatch):
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    grammar, copied = token_files.compress(ids), []
    plain = token_files.Grammar._copied
    monkeypatch.setattr(token_files.Grammar, "_copied", lambda *a: copied.append(1) or plain(*a))
    assert grammar.read().tolist() == ids.tolist() and copied
    for start, count in ((1, 19_000), (777, 15_000), (3000, 17_000)):
        assert grammar.read(start, count).tolist() == ids[start : start + count].tolist()


def test_token_files_give_back_what_the_tokenizer_gives(spark, odd, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    more = ["It's O'Neil's, isn't it?!", "STRASSE Straße ÉPÉE été", "a<|endoftext|>b <|EndOfText|>", "x\x1cy z w", "日本語 Ωσ ΟΔΟΣ İ", "don''t '''s 12,5% $$$", "word..." * 40]
    rows = [*odd, *((300 + k, t) for k, t in enumerate(more))]
    token_files.write_tokens(table(spark, rows).repartition(3), path, f"{scratch}/tokens", shard=500)
    expected, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    found = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    everything = [k for *_, ids in expected for k in ids]
    for a, n in ((0, 10), (start // 2, 3000), (start - 5, 50), (start + 1, 5)):
        assert token_files.read_range(spark, f"{scratch}/tokens", a, n).tolist() == everything[a : a + n]


def test_token_files_of_an_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(table(spark, []), path, f"{scratch}/tokens")
    assert token_files.read_tokens(spark, f"{scratch}/tokens").count() == 0
    assert len(token_files.read_range(spark, f"{scratch}/tokens", 0, 5)) == 0
