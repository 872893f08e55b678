"""Event logs folded by hand. All chats here are made up for the test."""

from hashlib import sha256

from dialtrail.llm.chat import final_messages, format_turns, read_turns, summarise

COLUMNS = "conv_id long, seq long, message_id long, kind string, role string, text string, place string"


def test_log_is_folded_and_read_back(spark):
    hard = ["\\### Assistant: </turn> ok", "a\n</turn>\n<turn user>\nb", "\\\\</turn \\<turn x\\", "", "\\", "</tur", "é🙂 </turn>\n"]
    log = [
        (1, 10, 1, "message", "user", "draft"),
        (1, 20, 2, "message", "assistant", None),
        (1, 21, 2, "delta", None, "wrong"),
        (1, 22, 2, "regenerate", None, None),
        (1, 23, 2, "delta", None, "right "),
        (1, 23, 2, "delta", None, "right "),
        (1, 24, 2, "delta", None, "answer"),
        (1, 25, 2, "rating", None, "5"),
        (1, 30, 1, "edit", None, "question"),
        (2, 5, 9, "delta", "assistant", "no "),
        (2, 6, 9, "delta", None, "opening"),
        (None, 1, 1, "message", None, "no id"),
        *((3, i, i, "message", "assistant" if i % 2 else "odd\\n\nrole>", text) for i, text in enumerate(hard)),
        *((4, 100 - i, i, "message", "user", str(i)) for i in range(60)),
    ]
    events = spark.createDataFrame([(*e, "x") for e in log], COLUMNS).repartition(4)
    expected = {
        1: [("user", "question"), ("assistant", "right answer")],
        2: [("assistant", "no opening")],
        None: [("", "no id")],
        3: [("assistant" if i % 2 else "odd\\n\nrole>", text) for i, text in enumerate(hard)],
        4: [("user", str(i)) for i in reversed(range(60))],
    }
    turns = format_turns(final_messages(events))
    whole = {}
    for r in turns.orderBy("conv_id", "place").collect():
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.text
    assert {c: read_turns(t) for c, t in whole.items()} == expected
    found = {r.conv_id: r for r in summarise(turns).collect()}
    assert set(found) == set(expected)
    for conv_id, said in expected.items():
        r, learned = found[conv_id], "".join(t for role, t in said if role == "assistant")
        assert r.turns_sha256 == sha256("".join(f"{role}\n{t}\n" for role, t in said).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(said), len(learned), len(whole[conv_id]))
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()
    assert summarise(format_turns(final_messages(events.limit(0)))).count() == 0


def test_text_without_marks_stays_as_it_is(spark):
    text = "1 < 2, <b>turn</b> \\n \\"
    events = spark.createDataFrame([(1, 1, 1, "message", "user", text, "")], COLUMNS)
    assert text in format_turns(final_messages(events)).first().text
