"""Edge-case documents and reference implementations for the operator tests."""

import base64
import os
import random
import re
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpath.llm.pretokens import SPLIT_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Extra column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "copy",
    "rank",
    "count",
    "chunk",
    "fingerprint",
    "ids",
    "a.b",
)


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with twelve words per line."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu né pö ra se ti vo".split()
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(random_words[i : i + 12]) + "." for i in range(0, n_words, 12)
    )


# All texts are synthetic, and some are intentionally malformed.
EDGE_CASE_ROWS = [
    (1, prose(1, 80), "web"),
    (2, None, "web"),
    (3, "", None),
    (4, " \t\n\r\x0b\x0c ", "web"),
    (None, prose(2, 50), "books"),
    (None, prose(3, 50), None),
    (5, prose(4, 60), "web"),
    (5, prose(4, 60), "web"),
    (6, prose(5, 30), "web"),
    (6, prose(6, 30), "books"),
    (7, prose(1, 80), "books"),
    (8, prose(7, 120_000), "web"),
    (9, "x" * 50_000, "web"),
    (-10, "It's <|endoftext|> ÀΣ 漢字🙂 J̌   a\x1cb\x00 ` 12½  \n\n they'll", "web"),
    (2**62, "One two", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from ``EDGE_CASE_ROWS`` and add ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).coalesce(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def data_dir(name: str) -> str:
    return _resolve_env_path("TEST_DATA_DIR", name)


def tokenizer_file(name: str) -> str:
    return _resolve_env_path("TOKENIZER_DIR", name)


def _resolve_env_path(env_var: str, name: str) -> str:
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return str(Path(os.environ[env_var], name))


@cache
def plain_encoding() -> tiktoken.Encoding:
    lines = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
