"""Interpretable quality filters: two fixed rules and a decision list learned from labelled data.

Statistics, training and evaluation use only built-in Spark functions. Evaluating a corpus takes a
single scan with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.llm.decision_lists import DecisionList, learn_decision_list
from wattpath.llm.labels import sample_labels, attach_texts
from wattpath.llm.rows import unpacked
from wattpath.llm.text_statistics import let, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Rule features, as (numerator, denominator). Ratios are comparable across text lengths.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules over ``RATIOS`` from a sample of at most ``max_examples`` labels.

    Args:
        documents: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label``, 0 for bad and 1 for good. If either class is missing, the
            decision list is empty and only the fixed rules apply.
    """
    sample = attach_texts(documents, sample_labels(documents, labels, max_examples))
    features = let(text_statistics(F.col("text")), _compute_ratios)
    return learn_decision_list(
        sample.select(F.col("doc_id").alias("id"), "label", features.alias("features"))
    )


def evaluate_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :func:`text_statistics` and rule results for each full ``text``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty
    ones. ``rejected_by`` is the first matching learned rule, if any, and ``kept`` is true if the
    text passes both checks. Results depend only on a row's text, not its id. Existing columns
    with the same names as the added ones are replaced.
    """
    evaluated = documents.select(
        F.struct("*").alias("row"), _build_verdict_column(rules).alias("verdict")
    )
    field_names = evaluated.schema["verdict"].dataType.names
    return unpacked(evaluated, **{name: F.col("verdict")[name] for name in field_names})


def drop_rejected(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, unchanged."""
    return documents.filter(_build_verdict_column(rules)["kept"])


def _build_verdict_column(rules: DecisionList) -> Column:
    def apply_rules(counts: Column) -> Column:
        n_words = counts["n_words"]
        too_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | too_repetitive
        rejected_by = rules.first_match(_compute_ratios(counts))
        return (
            counts.withField("base_failed", base_failed)
            .withField("rejected_by", rejected_by)
            .withField("kept", ~base_failed & rejected_by.isNull())
        )

    return let(text_statistics(F.col("text")), apply_rules)


def _compute_ratios(counts: Column) -> Column:
    return F.struct(
        *(
            (counts[num] / F.greatest(counts[denom], F.lit(1))).alias(name)
            for name, (num, denom) in RATIOS.items()
        )
    )
