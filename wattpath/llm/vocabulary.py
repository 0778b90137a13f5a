"""Byte-level BPE vocabulary loaded from a ``.tiktoken`` ranks file."""

import base64
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from wattpath.llm.pretokens import split_pretokens
from wattpath.llm.tasks import configure_executors

ID_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """Serializable handle to a broadcast ranks file, which each worker parses once."""

    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, ranks_file: str) -> "Vocabulary":
        """Read a file with one token per line: its bytes in base64, a space and its rank."""
        configure_executors()
        return cls(spark.sparkContext.broadcast(Path(ranks_file).read_bytes()))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each pre-token to token ids independently, without special tokens."""
        encode = _build_bpe_encoding(self.content.value).encode_ordinary
        return pa.array(map(encode, words.cast(pa.string()).to_pylist()), ID_LIST_TYPE)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode a bounded batch of non-null texts to token ids."""
        words, text_offsets = split_pretokens(texts)
        dict_encoded = pc.dictionary_encode(words)
        ids_per_word = self.encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return concatenate_lists(ids_per_word, text_offsets)

    def token_table(self) -> pa.Table:
        """Return the ``token_id`` and ``token_bytes`` of every token."""
        return _build_token_table(self.content.value)


def concatenate_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    fields = content.split()
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


@lru_cache(maxsize=1)
def _build_bpe_encoding(content: bytes) -> tiktoken.Encoding:
    """Build an encoding that treats its entire input as a single pre-token."""
    return tiktoken.Encoding(
        "merger",
        pat_str="(?s).+",
        mergeable_ranks=_parse_ranks(content),
        special_tokens={},
    )


@lru_cache(maxsize=1)
def _build_token_table(content: bytes) -> pa.Table:
    ranks = _parse_ranks(content)
    return pa.table(
        {"token_id": pa.array(ranks.values(), pa.int32()), "token_bytes": list(ranks)}
    )
