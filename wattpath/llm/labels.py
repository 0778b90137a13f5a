"""Prepare labelled training data for the quality models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.llm.tasks import sanitize_text
from wattpath.workspace import stage


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third evaluation split. False for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def get_training_labels(labels: DataFrame, label_col: str = "quality") -> DataFrame:
    """Return ``doc_id`` and ``label`` (0 or 1) for the documents that are not held out.

    Rows are deduplicated. Null ids, non-binary labels and documents with conflicting labels are
    dropped.
    """
    return (
        labels.select("doc_id", labels[label_col].alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .filter(~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Draw a deterministic, uniform sample of up to ``max_examples`` labels with a document."""
    matched_labels = labels.select("doc_id", "label").join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return stage(
        matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )


def attach_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto a broadcastable sample, taking the minimum text for duplicate ids."""
    texts = documents.select("doc_id", sanitize_text(F.col("text")).alias("text"))
    joined = texts.join(F.broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))
