"""The text operators on small tables with odd rows.  All texts and personal data are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stocksense.llm import contamination, hidden_markov, language, mixing, piecewise, pseudonyms, quality, simhash, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, fp string, size string"
WORDS = "the of and house river stone light winter letter garden music paper silver road window".split()


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "s", "f", "z") for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, an empty and a long text, copies, and a repeated row."""
    draw = random.Random(1)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    rows = [(k, text(60), "en", f"s{k % 3}") for k in range(20)]
    rows += [(20, rows[3][1], "en", "s0"), (21, "", "en", None), (22, None, None, "s1"), (23, text(30_000), None, "s2"), (None, text(9), "en", "s2"), (5, *rows[5][1:])]
    return table(spark, rows).cache()


def counts(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.select("doc_id").collect())


def test_operators_keep_all_rows_of_an_odd_table(spark, odd):
    weights = quality.train_quality(odd, spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, quality int"))
    results = [quality.score_quality(odd, weights), simhash.near_duplicates(odd), pseudonyms.pseudonymise(odd, "k"), piecewise.add_fingerprints(odd)]
    results += [language.identify_language(odd, language.train_languages(odd)), hidden_markov.score_documents(odd.withColumn("held_out", F.col("doc_id") % 5 == 1))]
    results += [mixing.mix_sources(odd).select("doc.*")]
    for df in results:
        assert counts(df) == counts(odd), df.columns


def test_operators_take_an_empty_table(spark):
    none, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [quality.score_quality(none, quality.train_quality(none, labels)), simhash.near_duplicates(none), pseudonyms.pseudonymise(none, "k")]
    results += [language.identify_language(none, language.train_languages(none)), hidden_markov.score_documents(none.withColumn("held_out", F.lit(False)))]
    results += [mixing.mix_sources(none), contamination.find_passages(none, benchmark), piecewise.add_fingerprints(none)]
    assert [df.count() for df in results] == [0] * len(results)


def test_stages_keep_columns_and_act(spark, odd, tmp_path):
    item = odd.where("doc_id = 7").select(F.lit(1).cast("long").alias("item_id"), "text")
    item.write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(k, 1) for k in range(20)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = odd
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == odd.columns, name
        if name == "near duplicates":
            ids = [r.doc_id for r in docs.collect()]
            assert 3 in ids and 20 not in ids and ids.count(5) == 1
        if name == "decontamination":
            assert 7 not in [r.doc_id for r in docs.collect()]


def test_near_duplicates_equal_a_full_comparison(spark):
    draw = random.Random(4)
    rows = []
    for k in range(150):
        words = draw.choices([f"w{i}" for i in range(900)], k=200) if k % 5 == 0 else list(words)
        if k % 5:
            words[draw.randrange(200)] = "new"
        rows.append((1000 - k, " ".join(words), "en", "s"))
    prints = {i: simhash.text_fingerprint(t.encode()) for i, t, _, _ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root) and all((prints[a] ^ prints[b]).bit_count() > 2 or root[a] == root[b] for a in prints for b in prints):
            break
    found = simhash.near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    draw = random.Random(6)
    a, b, c, d, e = (" ".join(draw.choices(WORDS, k=80)) for _ in range(5))
    rows = [(2, a), (5, a), (5, b), (9, b), (None, c), (None, d), (None, d), (None, a), (7, e), (7, e)]
    kept = simhash.drop_near_duplicates(table(spark, [(i, t, "en", "s") for i, t in rows])).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted([(2, a), (5, b), (None, c), (None, d), (7, e)], key=repr)


def test_components_of_long_chains(spark):
    chains = spark.range(600).where("id % 200 > 0").select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    found = {r.node: r.root for r in simhash.components(chains).collect()}
    assert sorted(found) == list(range(600)) and len(set(found.values())) == 3
    assert all(found[k] == found[k // 200 * 200] for k in found)


def test_passages_beyond_ascii(spark):
    item = "the old house - by the river - isn't far from the stone road and its garden... in winter light it shines"
    changed = item.replace(" - ", "\u2014").replace("'", "\u2019").replace("...", "\u2026").replace("in winter", "in\u00a0win\u00adter")
    chinese = "\u6cb3\u8fb9\u7684\u8001\u623f\u5b50\u79bb\u77f3\u8def\u4e0d\u8fdc\u51ac\u5929\u7684\u9633\u5149\u7167\u5728\u82b1\u56ed\u91cc"
    benchmark = spark.createDataFrame([(1, item), (2, chinese)], "item_id long, text string")
    texts = [f"before it \u201c{changed}\u201d and after", f"\u4eca\u5929\u6211\u4eec\u8bf4{chinese}\u3002\u660e\u5929\u89c1", "\u4eca\u5929\u6211\u4eec\u8bf4\u660e\u5929\u89c1", "na\u00efve caf\u00e9"]
    docs = table(spark, [(k, t, None, None) for k, t in enumerate(texts)])
    assert {(r.doc_id, r.item_id, r.similarity) for r in contamination.find_passages(docs, benchmark).collect()} == {(0, 1, 1.0), (1, 2, 1.0)}
    assert [r.doc_id for r in contamination.remove_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [2, 3]


def test_quality_and_language_hold_out(spark):
    draw = random.Random(9)
    good = lambda: " ".join(draw.choices(WORDS, k=50))
    bad = lambda: " ".join(w + "!!" for w in draw.choices(WORDS, k=50))
    german = lambda: " ".join(draw.choices("der die und nicht schule straße über weiß zeit licht".split(), k=40))
    rows = [(k, (bad if k % 3 == 0 else good)(), "en", "s") for k in range(200)] + [(k, german(), "de", "s") for k in range(200, 300)]
    docs = table(spark, [*rows, (999, "123 !!", None, None), (1000, None, "en", None)])
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(100)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert all((scored[k] >= 0.3) == (k % 3 > 0) for k in range(100, 200))
    found = {r.doc_id: r for r in language.identify_language(docs, language.train_languages(docs.where("doc_id % 2 = 0"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows)
    assert (found[999].lang_pred, found[999].score, found[1000].lang_pred) == ("und", 0.0, "und")


def test_pseudonyms_keep_form_and_links(spark):
    valid, invalid = "4539578763621486", "4539578763621487"
    text = f"mail jo.12@mail.example.com or {valid}, {invalid}; born 1984-02-29, +1 (555) 010-2030 at 192.0.2.17. password=abc123def456"
    one, two, clean, null, empty = [r.text for r in pseudonyms.pseudonymise(table(spark, [(k, t, None, None) for k, t in enumerate([text, f"again {valid}", "no 4.0. data 2024", None, ""])]), "k").orderBy("doc_id").collect()]
    assert (clean, null, empty) == ("no 4.0. data 2024", None, "")
    assert len(one) == len(text) or "192" not in one
    assert invalid in one and not [x for x in ("jo.12@", valid, "1984-02-29", "010-2030", "192.0.2.17", "abc123def456") if x in one]
    card = re.search(r"or (\d{16}),", one)[1]
    digits = [int(d) * (1 + k % 2) for k, d in enumerate(card[::-1])]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0 and two == f"again {card}"
    key = F.lit("k")
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    both = values.select("v", pseudonyms.permute(F.col("v"), key).alias("p"), pseudonyms.permute(pseudonyms.permute(F.col("v"), key), key, back=True).alias("b")).collect()
    assert len({r.p for r in both}) == 1000 and all(r.b == r.v for r in both)
    days = spark.range(0, 73000, 73).select("id", pseudonyms.permute_day(pseudonyms.permute_day(F.col("id"), key), key, back=True).alias("b"))
    assert days.where("id <> b").count() == 0


def test_pseudonyms_of_numbers_with_neighbours(spark):
    card, other, account = "4539578763621486", "378282246310005", "ES9121000418450200051332"  # made up for the test
    spaced = "ES91 2100 0418 4502 0005 1332"
    texts = [f"{card} 12/27", f"{card} 123", f"{account} EUR", f"{spaced} BIC", f"12 {card}", f"NR12 {card}", f"{other} 2024-05-01", f"a\n{card} 123 {card}\n", card, account]
    found = [r.text for r in pseudonyms.pseudonymise(table(spark, [(k, t, None, None) for k, t in enumerate(texts)]), "k").orderBy("doc_id").collect()]
    new_card, new_account = found[-2:]
    assert new_card != card and new_account != account
    assert found[:3] == [f"{new_card} 12/27", f"{new_card} 123", f"{new_account} EUR"]
    assert found[3].replace(" ", "") == f"{new_account}BIC" and found[3].endswith(" BIC")
    assert found[4:6] == [f"12 {new_card}", f"NR12 {new_card}"] and found[7] == f"a\n{new_card} 123 {new_card}\n"
    assert other not in found[6] and "2024-05-01" not in found[6]


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    sources = {"a": 300, "b": 60, "c": 200, "d": 5, None: 80}
    rows = [(k * 1000 + i, "w " * draw.randint(0, 60), "en", s) for k, (s, n) in enumerate(sources.items()) for i in range(n)]
    taken = mixing.mix_sources(table(spark, rows)).select("doc.source", "size", "target", "copies").collect()
    size, words = {}, {}
    for r in taken:
        size[r.source] = size.get(r.source, 0) + r.size
        words[r.source] = words.get(r.source, 0) + r.size * r.copies
    weight, target, free, left = dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2))), {}, set(size), sum(size.values())
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * size[s]]:
        target |= {s: 3 * size[s] for s in over}
        free -= set(over)
        left = sum(size.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for r in taken:
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 3
    assert all(abs(words[s] - target[s]) <= 200 for s in size)


@pytest.mark.parametrize("segment", [100, 1 << 20])
def test_archives_round_trip(spark, scratch, segment):
    texts = ["", None, "<p>é</p>" * 50, "x\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3, "same", "same", "\r\n\r\n0\r\n\r\n", "ü" * 3000]
    pages = spark.createDataFrame([(k, f"http://example.com/{k}", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(2), f"{scratch}/archive", chunk=37, segment=segment)
    found = {r.record_id.split(":")[-1][:-1]: r for r in warc.read_archives(spark, f"{scratch}/archive").withColumn("found", warc.payload_digest(F.col("payload"))).collect()}
    assert len(found) == len(texts) and all(r.complete for r in found.values())
    for k, t in enumerate(texts):
        r, first = found[f"{k}"], [x or "" for x in texts].index(t or "")
        assert r.payload_length == len((t or "").encode()) and (r.refers_to or r.record_id).endswith(f":{first}>")
        if first == k:
            import base64

            assert bytes(r.payload) == (t or "").encode() and r.digest == "sha1:" + base64.b32encode(hashlib.sha1(r.payload).digest()).decode() == "sha1:" + r.found


def test_archives_keep_pages_whose_ids_repeat_or_are_null(spark, scratch):
    long, longer = "a<b>" * 100, "c<d>" * 200
    rows = [(1, long), (1, long), (1, longer), (1, "short"), (1, "brief"), (None, longer), (None, "x"), (None, None), (2, long)]
    pages = spark.createDataFrame([(i, "http://example.com/", t) for i, t in rows], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archive", segment=100)
    found = warc.read_archives(spark, f"{scratch}/archive").withColumn("page_id", warc.page_id(F.col("record_id"))).collect()
    assert sorted((r.page_id, r.payload_length) for r in found) == sorted(("" if i is None else str(i), len(t or "")) for i, t in rows)
    assert all(r.complete for r in found) and len({r.record_id for r in found}) == len(rows)
    kinds = sorted((r.page_id, r.record_type) for r in found if r.payload_length == len(long))
    assert kinds == [("1", "response"), ("1", "revisit"), ("2", "revisit")]


@pytest.mark.parametrize("words", [0, 1, 100, 10_000])
def test_scores_are_finite_however_few_words_there_are(spark, words):
    draw = random.Random(words)
    text = " ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(words))
    rows = [(1, text, False), (2, "never seen before", True), (3, None, True), (4, text[:50], True)]
    found = hidden_markov.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(found) == 4 and all(-1e7 < r.score <= 0 and -1e7 < r.base_score <= 0 for r in found)


def test_pseudonyms_of_long_host_names_and_a_hidden_key(spark):
    long = "jo@" + "a." * 20_000 + "example"  # made up for the test
    docs = table(spark, [(1, f"{long} and jo@example.com", None, None)])
    hidden = pseudonyms.pseudonymise(docs, "not-to-be-seen")
    (row,) = hidden.collect()
    assert row.text.endswith("@example.com") and "jo@" not in row.text
    plan = hidden._jdf.queryExecution()
    assert "not-to-be-seen" not in plan.toString() + plan.optimizedPlan().toString() + plan.executedPlan().toString()
