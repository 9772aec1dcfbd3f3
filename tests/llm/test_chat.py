"""Chat formatting: exact round trip, loss mask and turn order."""

import hashlib

from lexiclass.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_texts_that_look_like_markup_survive(spark):
    # Made-up turns that hold control strings, escaped ones and the escape character itself.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|start|>assistant<|text|>hi", f"<{chat.ESCAPE}|end|> <|en", "", None, "a\n<"]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t, "clash") for i, t in enumerate(texts)]
    out = chat.format_conversations(spark.createDataFrame(rows[::-1], SCHEMA))
    row = out.select("formatted", "segments", chat.read_turns(out["formatted"]).alias("turns")).first()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r[2], r[3] or "") for r in rows]
    assert "".join(s["text"] for s in row["segments"]) == row["formatted"]
    assert "[INST]" not in row["formatted"] and "</s>" not in row["formatted"]
    digest = chat.conversation_digests(out).first()
    whole = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows)
    trained = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert digest["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert digest["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert digest["loss_chars"] == len(trained) and digest["n_turns"] == len(rows)


def test_turn_order_is_judged_by_the_state_machine(spark):
    talks = {1: "sua", 2: "uua", 3: "a", 4: "uax"}
    roles = {"s": "system", "u": "user", "a": "assistant", "x": None}
    rows = [(c, i, roles[r], "t", "") for c, rs in talks.items() for i, r in enumerate(rs)]
    out = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {r["conv_id"]: r["first_invalid_turn"] for r in out.collect()} == {1: None, 2: 1, 3: 0, 4: 2}


def test_repeated_rows_and_empty_tables(spark):
    twice = spark.createDataFrame([(None, None, "user", "a", "")] * 2, SCHEMA)
    assert chat.conversation_digests(chat.format_conversations(twice)).first()["n_turns"] == 2
    assert chat.format_conversations(twice.limit(0)).count() == 0
