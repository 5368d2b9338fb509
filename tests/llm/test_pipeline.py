"""Stages of the corpus pipeline on small tables with odd rows."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(start):
    return " ".join(f"w{i}" for i in range(start, start + 300))


def test_one_document_of_each_near_duplicate_group_stays(spark):
    texts = [
        (2, words(0)),
        (5, words(0) + " more"),
        (None, words(0)),
        (7, words(1000)),
        (7, words(2000)),  # another document under the same id
        (7, words(2000)),
        (None, words(3000)),
        (None, words(4000)),
        (9, None),
        (8, ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(2, words(0)), (7, words(1000)), (7, words(2000)), (8, ""), (None, words(3000)), (None, words(4000))]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
