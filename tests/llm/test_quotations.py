"""All messages in these tests are made up."""

from ordermart.llm.quotations import link_quotations

SHAPE = "message_id string, sent long, text string, depth string"


def test_replies_follow_what_they_quote(spark):
    rows = [
        ("c", 3, "On Monday B wrote:\n> > Shall we meet?\n> Yes, on Friday.\n\nFine.", "x"),
        ("a", 1, "Shall we meet?", "x"),
        ("b", 2, "> SHALL  we meet\r\nYes, on Friday.", "x"),
        ("d", 4, "> Shall we meet?\nNo.", "x"),
        ("e", 5, "> never written\nAlone", "x"),
        ("f", 0, None, "x"),
        (None, 9, "lost", "x"),
        ("a", 1, "Shall we meet?", "x"),
    ]
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text) for r in link_quotations(spark.createDataFrame(rows, SHAPE)).collect()}
    assert got == {
        "a": (None, "a", 0, "Shall we meet?"),
        "b": ("a", "a", 1, "Yes, on Friday."),
        "c": ("b", "a", 2, "Fine."),
        "d": ("a", "a", 1, "No."),
        "e": (None, "e", 0, "Alone"),
        "f": (None, "f", 0, ""),
    }
    assert link_quotations(spark.createDataFrame([], SHAPE)).collect() == []


def parents(spark, rows):
    return {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame([(*row, None) for row in rows], SHAPE)).collect()}


def test_common_messages_are_told_apart_by_what_they_answer(spark):
    rows = []
    for i in range(30):
        rows += [(f"a{i}", i, f"Question {i}?"), (f"b{i}", 100 + i, f"> Question {i}?\nThanks!"), (f"c{i}", 200 + i, f">> Question {i}?\n> Thanks!\nWelcome.")]
    got = parents(spark, rows)
    assert got == {f"a{i}": None for i in range(30)} | {f"b{i}": f"a{i}" for i in range(30)} | {f"c{i}": f"b{i}" for i in range(30)}


def test_the_last_of_equal_messages_is_answered(spark):
    got = parents(spark, [("a", 1, "Thanks!"), ("b", 5, "Thanks!"), ("c", 6, "> Thanks!\nWelcome."), ("d", 9, "Thanks!")])
    assert got["c"] == "b"


def test_messages_of_one_time_are_answered_only_if_no_earlier_one_is_there(spark):
    same = [(f"{i}:{t}", t, "> Hi\nHi" if t else "Hi") for i in range(9) for t in range(3)]
    got = parents(spark, [*same, ("a", None, "Undated."), ("b", None, "> Undated.\nTrue.")])
    assert got["b"] == "a"
    assert all(got[i].endswith(f":{t - 1}") for i, t, _ in same if t)


def test_deeper_levels_bridge_a_missing_message(spark):
    got = parents(spark, [("a", 1, "Shall we meet?"), ("x", 2, "Yes."), ("c", 3, ">> Shall we meet?\n> Yes.\nFine.")])
    assert got["c"] == "a"


def test_parts_of_a_message_lead_to_it(spark):
    rows = [("a", 1, "Hello\nThe plan is ready.\nRegards\nB"), ("b", 2, "Hello\nNothing new.\nRegards\nB"), ("c", 3, "> Hello\n> The plan is ready.\n> Regards\n> B.\n> (cut)\nGood.")]
    assert parents(spark, rows)["c"] == "a"


def test_long_conversation(spark):
    rows = [(str(i), i, (f"> line {i - 1}\n" if i else "") + f"line {i}", None) for i in range(70)]
    got = link_quotations(spark.createDataFrame(rows, SHAPE)).collect()
    assert {(int(r.message_id), r.conversation_id, r.depth) for r in got} == {(i, "0", i) for i in range(70)}
