import pytest
from pyspark.sql import functions as F

from lanewise.llm.chat_format import TURN_END, TURN_START, canonical_turns, format_turns, read_formatted

# Chat turns made up for the tests; several imitate the template's markers.
TURNS = [
    (1, 0, "system", "be <|short|>"),
    (1, 2, "assistant", f"{TURN_END}{TURN_START}assistant\nok"),
    (1, 1, "user", "<<||<|"),
    (2, 0, "assistant", ""),
    (2, 1, "assistant", "é🙂<"),
    (2, None, "us\\n\ner<|", None),
    (3, 0, None, "\n"),
    (4, 1, "user", "same"),
    (4, 1, "user", "same"),
]


def test_round_trip(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    turns = canonical_turns(rows, ["conv_id", "turn"])
    back = {r.conv_id: r for r in read_formatted(format_turns(turns, "conv_id", ["turn"])).collect()}
    for conv_id, row in back.items():
        expected = sorted(((-1 if turn is None else turn), role or "", text or "") for c, turn, role, text in TURNS if c == conv_id)
        assert [(t.role, t.text) for t in row.turns] == [(role, text) for _, role, text in expected]
        assert "".join(row.trained) == "".join(text for _, role, text in expected if role == "assistant")
        assert row.formatted.count(TURN_START) == len(expected)
    assert len(back) == 4


@pytest.mark.parametrize(
    ("schema", "record"),
    [
        ("messages array<struct<role: string, content: string>>", ([("user", "q"), ("assistant", "a")],)),
        ("conversations array<struct<from: string, value: string>>", ([("user", "q"), ("assistant", "a")],)),
        ("prompt string, completion string", ("q", "a")),
        ("response string, prompt string", ("a", "q")),
        ("instruction string, input string, output string", ("q", "", "a")),
    ],
)
def test_layouts_give_the_same_turns(spark, schema, record):
    records = spark.createDataFrame([(7, *record)], f"id long, {schema}")
    assert [tuple(t) for t in canonical_turns(records, ["id"]).first().turns] == [("user", "q"), ("assistant", "a")]


def test_other_names_of_roles(spark):
    records = spark.createDataFrame([(7, [("human", "q"), ("gpt", "a")]), (8, None)], "id long, conversations array<struct<from: string, value: string>>")
    found = {r.id: [tuple(t) for t in r.turns] for r in canonical_turns(records, ["id"]).collect()}
    assert found == {7: [("user", "q"), ("assistant", "a")], 8: []}


def test_unknown_layout(spark):
    with pytest.raises(ValueError, match="answer, question"):
        canonical_turns(spark.range(1).select("id", F.lit("a").alias("question"), F.lit("b").alias("answer")), ["id"])


def test_empty_table(spark):
    turns = canonical_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), ["conv_id", "turn"])
    assert read_formatted(format_turns(turns, "conv_id", ["turn"])).count() == 0
