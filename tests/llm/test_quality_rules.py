import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, data_dir, words
from tests.support import physical_plan
from wattpath.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from wattpath.llm.quality_rules import (
    drop_rejected,
    evaluate_quality_rules,
    learn_quality_rules,
)
from wattpath.llm.queries import quality_rule_verdicts, read_table

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    ]


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark, odd):
    rng = random.Random(0)
    # Use a tiny synthetic vocabulary so that n-grams and lines repeat and overlap.
    fragments = ["a ", "a ", "a ", "a\n", "🙂# ", "\r\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 70)), None) for n in range(300)]
    documents = odd.unionByName(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), allowMissingColumns=True
    )
    results = evaluate_quality_rules(
        documents.withColumn("kept", F.lit("old")), DecisionList()
    ).collect()
    assert len(results) == documents.count()
    for row in results:
        assert [row[name] for name in BASE_COLUMNS] == reference_statistics(row.text)
        assert row.kept is not row.base_failed


def test_learns_conjunctions_in_order_despite_noise(spark):
    rng = random.Random(0)
    points = [(rng.randrange(20), rng.randrange(20), rng.random()) for _ in range(3000)]
    should_reject = [x > 14 and y <= 9 or x <= 0 for x, y, _ in points]
    rows = [
        (n, int(should_reject[n] == (n % 97 == 0)), point)
        for n, point in enumerate(points)
    ]
    rows += [(-1, 1, (None, None, float("nan")))]
    schema = "id long, label int, features struct<x: int, y: int, noise: double>"
    examples = spark.createDataFrame(rows, schema)
    model = learn_decision_list(examples, min_support=10)
    assert [set(rule.conditions) for rule in model.rules] == [
        {Condition("x", True, 14.5), Condition("y", False, 9.5)},
        {Condition("x", False, 0.5)},
    ]
    predictions = examples.select(
        model.first_match(F.col("features")).isNotNull()
    ).collect()
    assert [row[0] for row in predictions] == [*should_reject, False]


def test_drop_rejected_preserves_kept_rows_without_udfs_or_shuffles(odd):
    rules = DecisionList((Rule((Condition("lines_per_word", True, 0.09),)),))
    filtered_df = drop_rejected(odd, rules)
    plan = physical_plan(filtered_df)
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert Counter(filtered_df.collect()) == Counter(
        odd.where("doc_id IN (1, 5, 7, 8)").collect()
    )


def test_empty_input_learns_no_rules(spark, empty):
    rules = learn_quality_rules(
        empty, spark.createDataFrame([(1, 0)], "doc_id long, label int")
    )
    assert (
        rules == DecisionList() and evaluate_quality_rules(empty, rules).collect() == []
    )


def test_query_keeps_good_documents_and_rejects_bad_ones(spark):
    verdicts = quality_rule_verdicts(spark, data_dir("sf0.1"))
    held_out = verdicts.where("crc32(string(doc_id)) % 3 = 1")
    rows = held_out.join(
        read_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in rows
            if row.quality == label and not row.base_failed
        ]
        assert np.mean(is_correct) >= 0.98
