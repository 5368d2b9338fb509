"""Toxicity, web addresses, benchmark passages and BPE: held-out accuracy, brute force and exact round trips."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgeline.llm import bpe, contamination, toxicity, url_filter

DOCS = "doc_id long, text string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_severity_ranks_unseen_texts(spark):
    random = np.random.default_rng(1)
    # Made-up insults among made-up words.
    neutral, bad = [f"w{i}" for i in range(300)], ["fool", "fools", "rotter", "rotten"]
    make = lambda n: " ".join(random.permutation([*random.choice(neutral, 60), *random.choice(bad, n)]))
    texts = [(i, make((i % 4) * 3)) for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], DOCS).withColumns({"severity": F.lit("clash"), "toxic": F.lit("clash")})
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(900, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    graded = {r.doc_id: r.severity for r in toxicity.grade_texts(docs, toxicity.fit_severity(docs, labels)).collect()}
    means = [np.mean([graded[i] for i in range(200, 400) if i % 4 == n]) for n in range(4)]
    assert means == sorted(means)
    right = [(graded[i] >= toxicity.TOXIC) == (i % 4 > 0) for i in range(200, 400)]
    assert np.mean(right) > 0.95 and graded[900] == graded[901] < toxicity.TOXIC


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a")], DOCS)
    model = toxicity.fit_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.severity for r in toxicity.grade_texts(docs, model).collect()] == [0.0]


RULES = {"net/": "block", "example.net/en/": "allow"}


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://A.example.NET/en/1?x=/", ("a.example.net", "/en/1", "example.net/en/")),
        ("http://badexample.net/en/", ("badexample.net", "/en/", "net/")),
        ("http://x.net", ("x.net", "", None)),
        ("http://x.org?u=http://y.net/", ("x.org", "", None)),
        ("x.net/en/", ("", "", None)),
        (None, ("", "", None)),
        ("", ("", "", None)),
    ],
)
def test_rules_fit_hosts_subdomains_and_paths(spark, url, expected):
    table = spark.createDataFrame([(1, url)], "page_id long, url string").withColumn("rule", F.lit("clash"))
    (row,) = url_filter.judge_urls(table, RULES).collect()
    assert (row.host, row.path, row.rule) == expected and row.verdict in ("allow", "block")


def test_unruled_addresses_are_judged_by_how_they_read(spark):
    random = np.random.default_rng(2)
    name = lambda letters: "".join(random.choice(list(letters), 12))
    urls = [(i, f"http://{name('abcde' if i % 2 else 'vwxyz')}.{'example.net/en/' if i % 2 else 'net/'}") for i in range(300)]
    urls += [(1000 + i, f"http://{name('abcde' if i % 2 else 'vwxyz')}.org/") for i in range(100)]
    judged = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), RULES).collect()
    assert np.mean([(r.verdict == "allow") == bool(r.page_id % 2) for r in judged if r.page_id >= 1000]) > 0.95


def test_markov_probabilities_sum_to_one_after_any_context():
    model = url_filter.MarkovModel(["abab", "abc"], order=2)
    for context in ("", "a", "ab", "zz"):
        tail = (url_filter.EDGE * 2 + context)[-2:]
        seen = [model.contexts.get(tail[2 - k :]) for k in range(3)]
        chance = lambda c: _blend(seen, c)
        known = set("abc" + url_filter.EDGE)
        rest = (url_filter.ALPHABET - len(known)) * chance("?")
        assert sum(map(chance, known)) + rest == pytest.approx(1)


def _blend(seen, char):
    p = 1 / url_filter.ALPHABET
    for context in seen:
        if context is None:
            break
        kinds, weight, counts = context
        p = (counts.get(char, 0) + kinds * p) / weight
    return p


def text_of(seed, size):
    return "".join(np.random.default_rng(seed).choice(list("abcdefghij  "), size))


def test_benchmark_passages_are_found_also_when_edited(spark):
    items = [(1, text_of(1, 300)), (2, text_of(2, 90)), (3, "short"), (4, None)]
    edited = list(items[1][1])
    edited[20], edited[50] = "Z", "ZZ"
    texts = [
        text_of(3, 500) + items[0][1].upper().replace(" ", " \n") + text_of(4, 100),
        "".join(edited) + text_of(5, 400),
        text_of(6, 2000) + " short",
        items[0][1][:60] + text_of(7, 300),
        None,
        "",
        items[0][1] + items[1][1],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("benchmark_items", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.benchmark_matches(docs, benchmark).orderBy("doc_id").collect()
    assert [r.benchmark_items for r in found] == [[1], [2], [], [], [], [], [1, 2]]
    assert contamination.benchmark_matches(docs, benchmark.limit(0)).where(F.size("benchmark_items") > 0).count() == 0


def test_a_verbatim_excerpt_is_found_wherever_it_starts():
    item = text_of(8, 239).strip().ljust(239, "x")
    index = contamination.PassageIndex([(1, item)])
    texts = [text_of(9, 300) + item[i : i + 160] + text_of(10, 300) for i in range(80)]
    assert index.items_in([*texts, item[17:222], text_of(11, 900)]) == [{1}] * 81 + [set()]


def test_short_items_are_found_whole_and_unedited(spark):
    items = [(1, "Who wrote Faust?"), (2, "12345678"), (3, text_of(12, 47))]
    texts = ["q: who  wrote faust? a: goethe", "who wrote fausts", "0123456789", text_of(13, 90) + items[2][1] + "k"]
    found = contamination.benchmark_matches(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert [r.benchmark_items for r in found.orderBy("doc_id").collect()] == [[1], [], [2], [3]]


def test_blocks_of_a_benchmark_are_looked_for_one_after_the_other(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK", 1)
    items = [text_of(i, 200) for i in range(20, 23)]
    texts = [items[2] + " and " + items[0], None, items[1], text_of(30, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = contamination.benchmark_matches(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [r.benchmark_items for r in found.orderBy("doc_id").collect()] == [[0, 2], [], [1], []]


def slow_edit_distance(passage, region):
    row = [0] * (len(region) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(region, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[j - 1] + 1))
    return min(row)


def test_alignment_equals_the_full_table():
    random = np.random.default_rng(4)
    sizes = random.integers(6, 13, 60)
    passages, regions = np.full((60, 12), contamination.NO_CHARACTER), np.full((60, 44), contamination.NO_CHARACTER)
    distances = []
    for passage, region, size in zip(passages, regions, sizes):
        passage[:size], region[12:32] = random.integers(0, 3, size), random.integers(0, 3, 20)
        distances.append(slow_edit_distance(passage[:size].tolist(), region[12:32].tolist()))
    for budget in range(8):
        found = contamination.aligned(passages, sizes, regions, np.full(60, budget))
        assert found.tolist() == [d <= budget for d in distances]


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(spark):
    texts = [
        None, "", " ", "It's  we'll\n\n x ", "aaaaaaaaa aaaa", "x<|endoftext|><|endoftext|> y", "é ünï 🎉🎉 中文字   z", "q" * 3000,
        "".join(map(chr, range(1, 700))),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("ids", F.lit("clash"))
    rows = bpe.decode_ids(bpe.encode_texts(docs, TOKENIZER), TOKENIZER).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row, text in zip(rows, texts, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.text == (text or "")
    assert bpe.encode_texts(docs.limit(0), TOKENIZER).count() == 0


def test_a_full_cache_of_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 3)
    encoder = bpe.Encoder(bpe.BytePairVocabulary(TOKENIZER))
    texts = ["one two three four", "two five six", "one two"]
    expected = [Tokenizer.from_file(TOKENIZER).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(encoder.encode([t])[0], "<u4").tolist() for t in texts] == expected


def test_long_words_are_merged_like_short_ones(monkeypatch):
    tokenizer, vocabulary = Tokenizer.from_file(TOKENIZER), bpe.BytePairVocabulary(TOKENIZER)
    rng = random.Random(5)
    make = lambda letters, size: "".join(rng.choices(letters, k=size))
    words = [make("etaoinshr", 20_000), "a" * 3_001, make("th\u00e9\u6e2c", 900), make("0123456789", 1_500), "x", ""]
    for limit, texts in ((bpe.LONG, words), (2, [make("aetin h", n % 40) for n in range(400)])):
        monkeypatch.setattr(bpe, "LONG", limit)
        ids = bpe.Encoder(vocabulary).encode(texts)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
