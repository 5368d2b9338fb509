"""Chats rebuilt from event logs, and exact round trips through the template.  All chat turns here are made up."""

import hashlib

from pyspark.sql import functions as F

from forgeline.llm import chat_format as chat

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string"


def messages(spark, rows):
    folded = chat.fold_events(spark.createDataFrame(rows, EVENTS)).orderBy("conv_id", "turn", "part").collect()
    return [(r.conv_id, r.turn, r.role, r.text) for r in folded]


def test_deltas_edits_and_regenerations_fold_into_final_messages(spark):
    rows = [
        (1, 0, 1, "message", "user", "hi"),
        (1, 1, 2, "delta", "assistant", "he"),
        (1, 1, 3, "delta", None, "llo"),
        (1, 2, 4, "message", "user", "answers the discarded text"),
        (1, 1, 5, "regenerate", "assistant", None),
        (1, 1, 7, "delta", None, "there"),
        (1, 1, 6, "delta", None, "hey "),
        (1, 2, 8, "message", "user", "tpyo"),
        (1, 2, 9, "edit", "user", "typo"),
        (2, None, None, None, None, None),
    ]
    assert messages(spark, rows) == [
        (1, 0, "user", "hi"), (1, 1, "assistant", "hey there"), (1, 2, "user", "typo"), (2, None, "", ""),
    ]


def test_control_strings_in_texts_survive_the_round_trip(spark):
    tricky = ["<|end|>", "<\\|text|>", "<\\\\|", "<", "|>", "<<|turn|>assistant<|text|>", "", None, "é🎉\n\n", "</s>[INST] ok [/INST]"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(tricky)] + [(1, 99, "<|turn|>", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("seq", F.lit("clash"))
    (out,) = chat.format_conversations(chat.message_events(table)).withColumn("turns", chat.parse(F.col("formatted"))).collect()
    assert [tuple(t) for t in out.turns] == [(role, text or "") for _, _, role, text in rows]
    assert out.formatted == "".join(s.text for s in out.segments)
    (digest,) = chat.format_digests(chat.message_events(table)).collect()
    trained = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    turns = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows)
    assert (digest.n_turns, digest.loss_chars, digest.formatted_chars) == (len(rows), len(trained), len(out.formatted))
    assert digest.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert digest.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()


def test_repeated_rows_stay_messages_of_their_own_and_nothing_gives_nothing(spark):
    table = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    (out,) = chat.format_conversations(chat.message_events(table)).withColumn("turns", chat.parse(F.col("formatted"))).collect()
    assert [t.text for t in out.turns] == ["a", "a", "b"]
    assert chat.format_conversations(chat.message_events(table.limit(0))).count() == 0


def test_no_python_runs_on_the_executors(spark):
    table = spark.createDataFrame([(1, 0, "user", "b")], "conv_id long, turn long, role string, text string")
    plan = chat.format_digests(chat.message_events(table))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
