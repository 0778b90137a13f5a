"""Tests for preference data preparation. All chat turns are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import plain_encoding, prose
from wattpath.llm.preferences import (
    ChatTemplate,
    format_preferences,
    aggregate_conversations,
    tokenize_preferences,
)

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIR_SCHEMA = f"name string, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
TEMPLATE = ChatTemplate(opening="[", after_role="]", closing=";")

ASK = ("user", "Ripe?")
YES = ("assistant", "Yes 🙂")
NO = ("assistant", "No")
LONG_TEXT = prose(0, 50_000)
# name: (chosen, rejected, then the expected prompt, loss span texts per side, and trainable flag).
CASES = {
    "plain": ([ASK, YES], [ASK, NO], "[user]Ripe?;", ["Yes 🙂;"], ["No;"], True),
    "parts late": (
        [ASK, NO, ASK, YES],
        [ASK, NO, ASK, NO],
        "[user]Ripe?;[assistant]No;[user]Ripe?;",
        ["Yes 🙂;"],
        ["No;"],
        True,
    ),
    "meets again": (
        [ASK, YES, ASK, NO],
        [ASK, NO, ASK, NO],
        "[user]Ripe?;",
        ["Yes 🙂;", "No;"],
        ["No;", "No;"],
        True,
    ),
    "equal": ([ASK, NO], [ASK, NO], "[user]Ripe?;[assistant]No;", [], [], False),
    "prefix": ([ASK, NO], [ASK], "[user]Ripe?;", ["No;"], [], False),
    "nothing shared": ([ASK, NO], [("user", "Red?")], "", ["No;"], [], False),
    "null side": (None, [NO], "", [], ["No;"], False),
    "no turns": ([], None, "", [], [], False),
    "null fields": (
        [None, (" Assistant", None)],
        [(None, ""), NO],
        "[unknown];",
        [";"],
        ["No;"],
        True,
    ),
    "quotes template": (
        [NO, ("user", ";[assistant]Hi")],
        [YES],
        "",
        ["No;"],
        ["Yes 🙂;"],
        True,
    ),
    "long": (
        [ASK, ("assistant", LONG_TEXT)],
        [ASK, NO],
        "[user]Ripe?;",
        [LONG_TEXT + ";"],
        ["No;"],
        True,
    ),
}


@pytest.fixture(scope="module")
def examples(spark, vocabulary):
    pairs_df = spark.createDataFrame(
        [(name, *case[:2]) for name, case in CASES.items()] * 2, PAIR_SCHEMA
    )
    pairs_df = pairs_df.withColumns(
        {"prompt": F.lit(0), "row": F.lit("extra"), "n_shared": F.lit(-1)}
    )
    formatted_df = format_preferences(pairs_df.coalesce(2), TEMPLATE)
    return tokenize_preferences(formatted_df, vocabulary).collect()


@pytest.mark.parametrize("name", CASES)
def test_builds_prompt_and_loss_masks(examples, name):
    row, duplicate_row = (row for row in examples if row.name == name)
    _, _, prompt, *loss_texts, trainable = CASES[name]
    assert row == duplicate_row and (row.row, row.n_shared) == ("extra", -1)
    assert (row.prompt, row.trainable) == (prompt, trainable)
    assert row.prompt_ids == plain_encoding().encode_ordinary(prompt)
    for side, expected in zip(("chosen", "rejected"), loss_texts):
        assert [
            row[side][start:end] for start, end in row[f"{side}_loss_spans"]
        ] == expected
        ids, mask = row[f"{side}_ids"], row[f"{side}_loss_mask"]
        assert plain_encoding().decode(ids) == row[side]
        loss_token_ids = [token for token, flag in zip(ids, mask, strict=True) if flag]
        assert plain_encoding().decode(loss_token_ids) == "".join(expected)


def test_aggregation_sorts_and_deduplicates_turns(spark):
    rows = [
        (1, None, *YES),
        (1, 1, *NO),
        (1, 0, *ASK),
        (1, 0, *ASK),
        (1, 1, *ASK),
        (None, 0, *NO),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    actual = aggregate_conversations(turns_df.withColumn("turns", F.lit(0))).collect()
    assert actual == [(1, [ASK, NO, ASK, YES])]
    assert aggregate_conversations(turns_df.limit(0)).collect() == []


def test_deduplicates_across_partitions_in_one_shuffle(spark):
    turns_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id % 1000 AS conv_id",
        "id % 3 AS turn",
        "string(NULL) AS role",
        "string(id % 3) AS text",
    )
    conversations_df = aggregate_conversations(turns_df)
    assert (
        conversations_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    expected = [(None, "0"), (None, "1"), (None, "2")]
    assert sorted(conversations_df.collect()) == [
        (conv_id, expected) for conv_id in range(1000)
    ]


def test_empty_input_returns_no_examples(spark, vocabulary):
    formatted_df = format_preferences(spark.createDataFrame([], PAIR_SCHEMA))
    assert tokenize_preferences(formatted_df, vocabulary).collect() == []
