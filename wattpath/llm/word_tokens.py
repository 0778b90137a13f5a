"""Encode text to token ids using a ``tokenizers`` file whose tokens never span whitespace.

Such a tokenizer gives a word the same ids regardless of context. Each worker therefore keeps a
bounded word cache and calls the library only on cache misses, which is several times faster.
The cache is stored in Arrow columns because a worker retains it across all later jobs and a dict
would use four times the memory.
"""

import string
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from wattpath.llm.tasks import map_texts, release_memory

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 690_000

_MAX_CHUNKS = 64
_WORD_IDS = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Most uncached words are Latin letters with optional trailing punctuation. Unless the probe check
# fails, they bypass the library's normalizer and pre-tokenizer, which cost more than merging.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = ".,;:!?#$%&*"
_PROBE = f"It's  TWO\twords,\n\nor 23. Größe{_MARKS} {_LETTERS} {'. '.join(_LETTERS)}"


class WordEncoder:
    """Encodes texts word by word, producing the same ids as tokenizing each full text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        release_memory()
        for translation_table in ({ord(c): self._prepared(c) for c in _LETTERS}, None):
            self._symbols = translation_table
            self._known = _WORD_IDS.empty_table()
            if self.encode([_PROBE.encode()])[0].as_py() == self._ask(_PROBE):
                return
        raise ValueError("the tokenizer must drop the white space between words")

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Encode UTF-8 texts to token ids, packed as little-endian uint32 values."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = pc.dictionary_encode(words.values)
        n_distinct = len(dict_encoded.dictionary)
        part_ids = self._looked_up(
            pa.concat_arrays(self._stems_and_marks(dict_encoded.dictionary))
        )
        ids = pc.binary_join_element_wise(
            part_ids[:n_distinct], part_ids[n_distinct:], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )

    def _stems_and_marks(self, words: pa.Array) -> list[pa.Array]:
        """Split plain words into a lowercase stem and trailing punctuation for more cache hits."""
        stems = pc.ascii_rtrim(words, _MARKS)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.binary_join_element_wise(stems, suffixes, ""), words)
        can_split = pc.and_(is_plain, self._symbols is not None)
        return [
            pc.if_else(can_split, pc.ascii_lower(stems), words),
            pc.if_else(can_split, suffixes, ""),
        ]

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids. Misses are encoded once and cached if capacity allows."""
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = pc.unique(
            words.filter(pc.invert(pc.is_in(words, hits["word"].combine_chunks())))
        )
        is_alpha = pc.equal(pc.utf8_ltrim(misses, _LETTERS), "")
        ids = pa.array(
            map(self._ids, misses.to_pylist(), is_alpha.to_pylist()), pa.binary()
        )
        new_entries = pa.table([misses, ids], schema=_WORD_IDS)
        self._remember(new_entries)
        lookup = pa.concat_tables([hits, new_entries])
        indices = pc.index_in(words, lookup["word"].combine_chunks())
        return lookup["ids"].combine_chunks().take(indices)

    def _remember(self, new_entries: pa.Table) -> None:
        cache = pa.concat_tables([self._known, new_entries])
        # Frequent words tend to appear early, so evict the newest entries.
        if len(cache) > MAX_REMEMBERED_WORDS:
            cache = cache[: MAX_REMEMBERED_WORDS * 9 // 10]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > _MAX_CHUNKS else cache
        )

    def _ids(self, word: str, is_alpha: bool) -> bytes:
        if is_alpha and self._symbols:
            return _pack_ids(
                [token.id for token in self._merge(word.translate(self._symbols))]
            )
        return self._ask(word)

    def _prepared(self, letter: str) -> str:
        """Normalize and pre-tokenize a letter into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return pre_tokenizer.pre_tokenize_str(letter)[0][0] if pre_tokenizer else letter

    def _ask(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_get_cached_encoder = lru_cache(maxsize=1)(WordEncoder)


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Encode a text to token ids followed by ``end_id``, packed as little-endian uint32 values.

    A null or empty text yields only ``end_id``. The tokenizer file is read once, on the driver.
    """
    tokenizer_json = SparkSession.active().sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return map_texts(
        text, lambda texts: _encode_texts(texts, tokenizer_json.value, end_id), "binary"
    )


def _encode_texts(texts: list[bytes], tokenizer_json: str, end_id: int) -> pa.Array:
    ids = _get_cached_encoder(tokenizer_json).encode(texts)
    return pc.binary_join_element_wise(ids, _pack_ids([end_id]), b"")
