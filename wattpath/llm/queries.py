"""Queries that run the operators with production settings on the tables in a data directory.

Each query takes ``(spark, data_dir)``, processes its full table and returns a summary of the
operator's output. Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.llm.block_search import build_index, quantize, search_index
from wattpath.llm.byte_bpe import decode_ids, encode_documents
from wattpath.llm.decision_lists import DecisionList
from wattpath.llm.html_extraction import extract_main_text, infer_wrappers
from wattpath.llm.labels import is_held_out, get_training_labels
from wattpath.llm.packing import PackedCorpus, pack_documents
from wattpath.llm.quality_ranker import (
    Ranking,
    fit_ranker,
    preferences_from_labels,
    rank_documents,
)
from wattpath.llm.quality_rules import evaluate_quality_rules, learn_quality_rules
from wattpath.llm.sharding import assign_shards, write_shards
from wattpath.llm.simhash import find_near_duplicate_groups
from wattpath.llm.vocabulary import Vocabulary
from wattpath.workspace import generate_unique_path

N_SHARDS = 16
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
QUANTIZATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards stratified by source, and return the shard assignments."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return write_shards(sharded, generate_unique_path(spark, "shards")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def pairwise_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranker trained without the held-out labels."""
    ranking = build_quality_ranking(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return ranking.scored(ranking.expected_bad_share()).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences, and return each piece with its position."""
    return build_piece_report(
        build_packed_corpus(read_table(spark, data_dir, "documents"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        radius=MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the wrapper inferred for its host."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded bytes."""
    vocabulary = load_byte_vocabulary(spark)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    ids = F.col("token_ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = read_table(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality_rules(documents, train_quality_rules(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours, among all embeddings, for every fiftieth ``vec_id``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("vector")
    )
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search_index(build_index(vectors), query_vectors, N_NEIGHBOURS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_byte_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level vocabulary of 50,256 tokens."""
    return Vocabulary.load(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))


def build_quality_ranking(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Ranking:
    """Rank ``docs`` with a ranker fitted on the labelled documents in ``data_dir``."""
    documents, labels = _read_documents_and_labels(spark, data_dir)
    ranker = fit_ranker(documents, preferences_from_labels(documents, labels))
    return rank_documents(docs, ranker)


def train_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Train a decision list on the labelled documents in ``data_dir``."""
    return learn_quality_rules(*_read_documents_and_labels(spark, data_dir))


def build_packed_corpus(docs: DataFrame) -> PackedCorpus:
    """Tokenize and pack ``docs`` with the production settings."""
    tokenizer_file = _tokenizer_file("word_bpe_49k.json")
    return pack_documents(
        docs, tokenizer_file, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )


def build_piece_report(packed: PackedCorpus) -> DataFrame:
    """Return one row per piece with its source span, token id checksum and packed position."""
    return packed.placed(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = get_training_labels(read_table(spark, data_dir, "labels"))
    return read_table(spark, data_dir, "documents"), labels


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
