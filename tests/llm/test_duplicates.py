"""Line, passage and near-duplicate removal against brute-force versions on small texts."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from forgeline.llm import line_dedup, passage_dedup, simhash

DOCS = "doc_id long, text string"


def words(seed, count):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, count)]


def cut(spark, *texts):
    table = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("first", F.lit("clash"))
    rows = line_dedup.remove_repeated_lines(table).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "first", "lines_removed"} if rows else True
    return [r.text for r in rows]


def test_later_passages_go_and_single_lines_stay(spark):
    first, later = "a\nb\nc\nd", "x\n a\n\nb \nc\nd\ny\na"
    assert cut(spark, first, later, "a\nb", None, "", "b\nq\nc") == [first, "x\ny\na", "a\nb", None, "", "b\nq\nc"]


def test_a_passage_that_runs_into_itself_keeps_its_first_occurrence(spark):
    assert cut(spark, "\n".join("abababab")) == ["a\nb\na"]
    assert cut(spark, "\n".join("z" * 50), "z\nz\nz") == ["z\nz\nz", ""]


def test_rows_with_the_same_id_and_text_are_one_document(spark):
    table = spark.createDataFrame([(None, "a\nb\nc"), (None, "a\nb\nc"), (3, "a\nb\nc")], DOCS)
    rows = line_dedup.remove_repeated_lines(table).collect()
    assert sorted((r.text, r.lines_removed) for r in rows) == [("", 3), ("a\nb\nc", 0), ("a\nb\nc", 0)]
    assert line_dedup.remove_repeated_lines(table.limit(0)).count() == 0


def slow_simhash(text, size):
    parts = [w.encode() for w in (text or "").replace("\x85", "?").split()]
    parts = [w.lower() for w in parts]
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + size]), 42) for i in range(max(len(parts) - size + 1, 1))] if parts else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """The smallest index reachable over links of at most ``distance`` bits."""
    found = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # so that crowded keys are dealt out
    texts = [None, "", " \t", "One", "one"]
    for group in range(4):
        base = words(group, 400)
        for copy in range(12):
            texts.append(" ".join(base[:copy * 3] + ["x"] * (copy % 3) + base[copy * 3 :]))
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("component", F.lit(1))).orderBy("doc_id").collect()
    values = [slow_simhash(t, 4) for t in texts]
    assert [r.fingerprint % 2**64 for r in got] == values
    assert [r.component_id for r in got] == components(values, 4)


def test_no_link_is_lost_between_random_fingerprints(spark):
    random = np.random.default_rng(11)
    values = {0, 1, 2**64 - 1}
    for _ in range(60):
        value = int(random.integers(0, 2**63)) * 2 + 1
        for _ in range(4):
            values.add(value)
            for bit in random.choice(64, random.integers(1, 6), replace=False):
                value ^= 1 << int(bit)
    values = sorted(values)
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4).collect()
    root = {s: s for (s,) in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 4
        root[find(a)] = find(b)
    expected = components(values, 4)
    for i in range(len(values)):
        for j in range(i):
            assert (find(signed[i][0]) == find(signed[j][0])) == (expected[i] == expected[j])


def test_compact_windows_equal_their_definition():
    for size, width, kinds in ((200, 7, 50), (100, 46, 1000), (300, 20, 30), (5, 9, 3)):
        hashes = np.random.default_rng(size).integers(1, kinds, size).astype(np.uint64)
        expected = []
        for place in range(size):
            first = last = place
            while first > 0 and hashes[first - 1] > hashes[place]:
                first -= 1
            while last < size - 1 and hashes[last + 1] >= hashes[place]:
                last += 1
            if last - first + 1 >= width:
                expected.append([first, place, last])
        assert passage_dedup.compact_windows(hashes, width).tolist() == expected


def test_repeated_passages_are_found_and_others_left_alone(spark):
    shared, edited = words(1, 80), words(1, 80)
    edited[40] = "other"
    texts = [
        " ".join(words(2, 200) + shared + words(3, 50)),
        " ".join(words(4, 30) + edited + words(5, 300)).upper(),
        " ".join(words(6, 400)),
        " ".join(shared[:40]),
        None,
        "",
    ]
    table = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (0, texts[0])], DOCS).withColumn("key", F.lit("clash"))
    (row,) = passage_dedup.repeated_passages(table).collect()
    assert (row.doc_id, row.first_word, row.last_word) == (1, 30, 109)
    assert (row.source_doc_id, row.source_first_word, row.source_last_word) == (0, 200, 279)
    assert row.similarity >= 0.8
    assert passage_dedup.repeated_passages(table.limit(0)).count() == 0


def test_no_exact_repeat_is_missed(spark):
    # Made-up texts out of a few pieces of 10 to 70 words, so that many share parts of a passage and few all of it.
    dice = np.random.default_rng(8)
    pieces = [words(100 + i, dice.integers(10, 70)) for i in range(25)] + [["la"] * 60, words(99, 7) * 12]
    texts = [[w for i in dice.integers(0, len(pieces), 6) for w in pieces[i]] for _ in range(120)]
    phrase = words(7, 40)
    for pair in range(40):
        passage = words(1000 + pair, 10) + phrase + words(2000 + pair, 10)
        texts += [words(3000 + 2 * pair + i, 50) + passage + words(5000 + 2 * pair + i, 50) for i in range(2)]
    texts += [texts[5], texts[5], words(9, 49), words(9, 49)]
    table = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], DOCS).repartition(5)
    covered = [set() for _ in texts]
    for row in passage_dedup.repeated_passages(table).collect():
        assert row.source_doc_id < row.doc_id
        covered[row.doc_id].update(range(row.first_word, row.last_word + 1))
    known = set()
    for doc, text in enumerate(texts):
        runs = [tuple(text[i : i + 50]) for i in range(len(text) - 49)]
        assert not {w for i, run in enumerate(runs) if run in known for w in range(i, i + 50)} - covered[doc]
        known.update(runs)


def test_an_edit_anywhere_in_a_passage_leaves_it_similar():
    source = [w.encode() for w in words(1, 60)]
    for place in range(5, 55):
        own = [*source[:place], b"edited", *source[place + 1 :]]
        ((first, last, low, high, similarity),) = passage_dedup.shared_passages(own, source)
        assert (first, last, low, high) == (0, 59, 0, 59) and similarity >= 0.8
