"""Repaired conversations, on turns made up for the test."""

from __future__ import annotations

from trendfold.llm.conversation_repair import cheapest_edits, plan_repairs, repaired_turns

TURNS = [
    ("a", 1, "system", "Be short."), ("a", 2, "user", "Hi."), ("a", 3, "assistant", "Hello."),
    ("b", 1, "user", "One."), ("b", 1, "user", "One."), ("b", 4, "user", "Two."), ("b", 5, "assistant", " \n"),
    (None, None, None, None), ("c", 7, "assistant", "Cut off"),
]


def test_plans_and_turns(spark):
    turns = spark.createDataFrame([(*t, 0, "x") for t in TURNS], "conv_id string, turn long, role string, text string, place long, audit string")
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        "a": (0, 0, 0, 0, 0, 0, "KKK"), "b": (2, 1, 1, 0, 2, 5, "KDRD"), None: (0, 1, 0, 0, 0, 2, "D"), "c": (0, 0, 0, 1, 0, 2, "D"),
    }
    repaired = [tuple(r) for r in repaired_turns(turns, plans).orderBy("conv_id", "place").collect()]
    assert repaired == [
        ("a", 1, "system", "Be short."), ("a", 2, "user", "Hi."), ("a", 3, "assistant", "Hello."),
        ("b", 1, "user", "One."), ("b", 2, "assistant", "Two."),
    ]
    assert plan_repairs(turns.limit(0)).isEmpty() and repaired_turns(turns.limit(0), plans.limit(0)).isEmpty()


def test_long_runs_cost_as_much_as_single_turns():
    user, assistant, cut = 8, 12, 11
    assert cheapest_edits([(user, 1000)]) == (500, "KR" * 500)
    assert cheapest_edits([(user, 1), (assistant, 1)] * 300) == (0, "KK" * 300)
    assert cheapest_edits([(cut, 100_000)]) == (200_000, "D" * 100_000)
    assert cheapest_edits([(user, 1)]) == (2, "D")


def test_inserted_turns_have_no_text(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 4)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    plans = plan_repairs(turns).drop("audit").selectExpr("*", "'KKKI' AS audit")
    assert [r.role for r in repaired_turns(turns, plans).orderBy("place").collect()] == ["user", "assistant", "user", "assistant"]
