"""Reply order from quotes. The messages are made up for the test."""

from paysift.llm.quotes import link_replies

CHAT = [
    (1, "Shall we meet on Monday?\nThe office is closed."),
    (2, "What about lunch?"),
    (3, "> shall we meet on  Monday\n\nYes, at ten."),
    (4, "> What about lunch?\nNo."),
    (5, ">> Shall we meet on Monday?\n> Yes, at ten.\nFine.\n"),
    (6, "> > Yes, at ten.\n> Fine.\n> Thanks\nSee you"),
    (7, "> Something nobody wrote\nHello"),
    (8, None), (9, ""), (10, "> > >"),
]


def test_threads(spark):
    rows = [(c, i, "user", t, 0) for c in ("a", None, "b") for i, t in CHAT] + [("a", 4, "user", CHAT[3][1], 0)]
    df = spark.createDataFrame(rows, "channel string, message_id long, role string, text string, depth int").repartition(4)
    got = link_replies(df).collect()
    assert len(got) == len(rows)
    parents = {3: 1, 4: 2, 5: 3, 6: 5}
    for r in got:
        assert r.parent_id == parents.get(r.message_id)
        root, depth = r.message_id, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        assert (r.root_id, r.depth) == (root, depth)
    texts = {r.message_id: r.text for r in got}
    assert texts[5] == "Fine." and texts[6] == "See you" and texts[1] == CHAT[0][1] and texts[8] is None and texts[10] == ""
    assert [r.message_id for r in got if r.channel == "b"] == [1, 3, 5, 6, 2, 4, 7, 8, 9, 10]


def test_long_thread_and_common_line(spark):
    rows = [("a", i, "u", f"> line {i - 1}\n> ok\nline {i}\nok") for i in range(300)]
    df = spark.createDataFrame(rows, "channel string, message_id long, role string, text string")
    assert sorted((r.message_id, r.root_id, r.depth) for r in link_replies(df).collect()) == [(i, 0, i) for i in range(300)]


def test_repeated_answers_and_missing_parents(spark):
    chat = ["Yes", "Tea?", "Cake?", "> Tea?\nYes", "> Tea?\nNo", "> Cake?\nYes", "> Yes\nGood", "> > Tea?\n> Yes\nGreen or black?",
            "> > Cake?\n> A message that is gone\nI see"]
    df = spark.createDataFrame([("a", i, "u", t) for i, t in enumerate(chat)], "channel string, message_id long, role string, text string")
    got = {r.message_id: (r.parent_id, r.root_id, r.depth) for r in link_replies(df).collect()}
    assert got == {0: (None, 0, 0), 1: (None, 1, 0), 2: (None, 2, 0), 3: (1, 1, 1), 4: (1, 1, 1), 5: (2, 2, 1), 6: (5, 2, 2), 7: (3, 1, 2), 8: (2, 2, 1)}


def test_empty_table(spark):
    assert link_replies(spark.createDataFrame([], "channel int, message_id int, role string, text string")).collect() == []
