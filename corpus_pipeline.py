"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. Both quality models
are trained on those two tables, because a filtered corpus lacks negative examples.

The first three stages filter rows and preserve all columns. Null and empty texts are dropped no
later than the quality rules stage, and duplicate rows no later than near-duplicate removal. Null
ids are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wattpath.llm import queries
from wattpath.llm.quality_rules import drop_rejected
from wattpath.llm.simhash import drop_near_duplicates
from wattpath.workspace import stage


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-ranked documents, using the estimated low-quality fraction as the cutoff."""
    ranking = queries.build_quality_ranking(spark, docs, sf_dir)
    return ranking.kept(ranking.expected_bad_share())


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed or learned quality rule."""
    return drop_rejected(docs, queries.train_quality_rules(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.MAX_HAMMING_DISTANCE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents, and return one row per piece with its sequence and offset."""
    return queries.build_piece_report(queries.build_packed_corpus(docs))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
