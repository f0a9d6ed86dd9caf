"""Chat logs folded, formatted and read back. All events and texts are made up for the test."""

import random

import pytest

from revlens.llm import chat

SCHEMA = "conv_id bigint, message string, seq bigint, kind string, role string, text string, turns string"


def log(spark, rows):
    return spark.createDataFrame([(*r, "a column of its own") for r in rows], SCHEMA)


def folded(df):
    return {r.conv_id: [(t.role, t.text) for t in r.turns] for r in df.collect()}


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, "q", 1, "start", "user", "hel"),
        (1, "q", 2, "delta", None, "lo"),
        (1, "a", 3, "start", "assistant", None),
        (1, "a", 4, "delta", None, "go away"),
        (1, "a", 6, "regenerate", None, None),
        (1, "a", 7, "delta", None, "good "),
        (1, "a", 8, "delta", None, "day"),
        (1, "a", 8, "delta", None, "day"),  # delivered twice
        (1, "q", 9, "edit", None, "hello!"),
        (1, "q", 10, "delta", None, "!"),
        (1, "q", 11, "seen", None, "not part of the text"),
        (2, "x", 5, "delta", None, "no start"),
        (3, "x", None, "start", None, None),
        (3, "z", None, "start", None, None),
        (3, "y", 0, "start", "user", "later"),
    ]
    random.Random(4).shuffle(rows)
    assert folded(chat.fold_events(log(spark, rows))) == {
        1: [("user", "hello!!"), ("assistant", "good day")],
        2: [("", "no start")],
        3: [("", ""), ("", ""), ("user", "later")],
    }
    assert chat.fold_events(log(spark, [])).count() == 0


@pytest.fixture(scope="module")
def tricky_chats():
    rng = random.Random(5)
    parts = ["<", "<turn>", "<text>", "</turn>", "</turn>\n", "\\", "<\\turn>", "<\\\\/turn>", "turn>", "text", ">", "\n", "é", "😀", "$1", "ok"]
    say = lambda: "".join(rng.choices(parts, k=rng.randrange(9)))
    chats = {c: [(rng.choice(["user", "assistant", say()]), say()) for _ in range(rng.randrange(1, 8))] for c in range(300)}
    return chats | {300: [("assistant", "<turn>" * 50_000), ("assistant", "\\" * 50_000)]}


def test_formatted_chats_read_back(spark, tricky_chats):
    chats = spark.createDataFrame(list(tricky_chats.items()), "conv_id bigint, turns array<struct<role:string,text:string>>")
    formatted = chat.format_chats(chats)
    read = {r.conv_id: r for r in chat.read_chats(formatted).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in read.items()} == tricky_chats
    for c, turns in tricky_chats.items():
        assert read[c].learned == "".join(text for role, text in turns if role == "assistant")
        assert read[c].formatted.count("<turn>") == read[c].formatted.count("</turn>\n") == len(turns)
    plain = spark.createDataFrame([(1, [("user", "a"), ("assistant", "b < c")])], chats.schema)
    assert chat.read_chats(chat.format_chats(plain)).first().formatted == "<turn>user<text>a</turn>\n<turn>assistant<text>b < c</turn>\n"
