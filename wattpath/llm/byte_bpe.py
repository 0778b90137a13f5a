"""Byte-level BPE encoding via a global shuffle of distinct words, and the matching decoder.

1. Documents are exploded into pre-tokens ("words") with positions, one bounded block at a time.
2. Each block's distinct words are shuffled by word. Positions are left out of this shuffle, so even
   the most frequent word has only one row per block and there are no hot keys.
3. Every distinct word in the corpus is encoded once.
4. The token ids are joined back to the blocks and reassembled by position.

Blocks are built from sorted rows and keyed by a content hash, so a task that is retried after
executor loss produces the same blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.llm.pretokens import split_pretokens
from wattpath.llm.tasks import (
    split_batches_by_bytes,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    slices_by_size,
    encode_utf8,
)
from wattpath.llm.vocabulary import ID_LIST_TYPE, Vocabulary, concatenate_lists

BLOCK_BYTES = 32 << 20

_ITEMS_PER_SLICE = 1 << 18

Batches = Iterator[pa.RecordBatch]


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of each full ``text``, matching tiktoken's output.

    No special tokens are used. Null or empty text yields no ids. Every row is encoded, even with a
    null or duplicate id. Other columns are ignored, and empty input returns no rows.

    Args:
        block_bytes: bytes of text a task buffers at a time, plus one document of any length.
    """
    id_type = documents.select("doc_id").schema[0].dataType.simpleString()
    texts = documents.select(
        F.col("doc_id").alias("doc_id"), encode_utf8(F.col("text")).alias("text")
    )
    blocks = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_explode_into_blocks, block_bytes),
            f"block long, doc_ids array<{id_type}>, n_words array<int>, positions array<binary>, "
            "word_sizes binary, word_bytes binary",
        )
        .repartition("block")
    )
    encoded_words = (
        blocks.mapInArrow(
            _explode_distinct_words, "block long, word_no int, word binary"
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            partial(_encode_distinct_words, vocabulary), "block long, answer binary"
        )
        .groupBy("block")
        .agg(F.collect_list("answer").alias("answers"))
    )
    return blocks.join(encoded_words, "block", "left").mapInArrow(
        _reassemble_documents, f"doc_id {id_type}, token_ids array<int>"
    )


def decode_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes using a map-side join with the broadcast token-byte table.

    An empty list yields empty bytes. A null list, or one with a null or unknown id, yields null.
    """

    @F.arrow_udf("binary")
    def join_token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary.token_table()
        for batch in batches:
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            for span in slices_by_size(sizes, 4 * _ITEMS_PER_SLICE):
                indices = pc.index_in(batch[span].flatten(), tokens["token_id"])
                token_bytes = tokens["token_bytes"].take(indices).combine_chunks()
                offsets = pa.array(sizes_to_offsets(sizes[span]), pa.int32())
                lists = pa.ListArray.from_arrays(
                    offsets, token_bytes, mask=batch[span].is_null()
                )
                yield pc.binary_join(lists, b"")

    return join_token_bytes(token_ids)


def _explode_into_blocks(block_bytes: int, batches: Batches) -> Batches:
    pending, size = [], 0
    for batch in split_batches_by_bytes(batches, "text"):
        pending.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield _build_block(pending)
            pending, size = [], 0
    if pending:
        yield _build_block(pending)
    pending.clear()
    pa.default_memory_pool().release_unused()


def _build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Dictionary-encode a block into one row of distinct words and per-position word indices."""
    words, doc_offsets = zip(*(split_pretokens(batch["text"]) for batch in batches))
    encoded = pc.dictionary_encode(pa.chunked_array(words)).chunks
    data, offsets = flatten_bytes(encoded[0].dictionary if encoded else words[0])
    hasher = xxhash.xxh3_64(data)
    hasher.update(offsets)
    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in batches])
    return pa.record_batch(
        {
            "block": [int.from_bytes(hasher.digest(), signed=True)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "n_words": [
                np.concatenate(
                    [np.diff(starts) for starts in doc_offsets], dtype=np.int32
                )
            ],
            "positions": pa.array(
                [[_compress_ints(chunk.indices.to_numpy()) for chunk in encoded]],
                pa.list_(pa.binary()),
            ),
            "word_sizes": [_compress_ints(np.diff(offsets))],
            "word_bytes": [zstandard.compress(data.tobytes())],
        }
    )


def _explode_distinct_words(batches: Batches) -> Batches:
    for block in _iter_rows(batches):
        sizes = _decompress_ints(block["word_sizes"].as_py())
        words = unflatten_bytes(
            zstandard.decompress(block["word_bytes"].as_py()), sizes_to_offsets(sizes)
        )
        word_nos = np.arange(len(words), dtype=np.int32)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(words)),
                "word_no": word_nos,
                "word": words,
            }
        )


def _encode_distinct_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Encode the sorted words of all blocks, emitting a compressed payload per block and batch."""
    last_word = None
    last_ids = pa.array([], ID_LIST_TYPE)
    for batch in batches:
        encoded = pc.dictionary_encode(batch["word"])
        cached_ids = (
            last_ids if encoded.dictionary[0].as_py() == last_word else last_ids[:0]
        )
        ids = pa.concat_arrays(
            [cached_ids, vocabulary.encode_words(encoded.dictionary[len(cached_ids) :])]
        )
        last_word = encoded.dictionary[-1].as_py()
        last_ids = ids[-1:]

        order = np.argsort(batch["block"].to_numpy(), kind="stable")
        blocks, block_starts = np.unique(
            batch["block"].to_numpy()[order], return_index=True
        )
        ids = ids.take(encoded.indices.take(order))
        offsets = ids.offsets.to_numpy()
        block_results = zip(
            np.split(batch["word_no"].to_numpy()[order], block_starts[1:]),
            np.split(np.diff(offsets), block_starts[1:]),
            np.split(ids.values.to_numpy(), offsets[block_starts[1:]]),
        )
        payloads = [
            _compress_ints(np.concatenate([[len(parts[0])], *parts]))
            for parts in block_results
        ]
        yield pa.record_batch({"block": blocks, "answer": payloads})


def _reassemble_documents(batches: Batches) -> Batches:
    for block in _iter_rows(batches):
        ids = _ids_by_word_no(block["answers"].as_py() or [])
        chunks = [_decompress_ints(chunk.as_py()) for chunk in block["positions"]]
        word_nos = pa.chunked_array(chunks, pa.int32())
        n_words = block["n_words"].values.to_numpy()
        doc_offsets = sizes_to_offsets(n_words)
        for span in slices_by_size(n_words, _ITEMS_PER_SLICE):
            span_word_nos = word_nos[
                doc_offsets[span.start] : doc_offsets[span.stop]
            ].combine_chunks()
            token_ids = concatenate_lists(
                ids.take(span_word_nos), sizes_to_offsets(n_words[span])
            )
            yield pa.record_batch(
                {"doc_id": block["doc_ids"].values[span], "token_ids": token_ids}
            )


def _ids_by_word_no(payloads: list[bytes]) -> pa.ListArray:
    """Unpack a block's payloads into token ids indexed by word number.

    Blocks with the same words share a key and receive each other's payloads, so entries are
    deduplicated.
    """
    if not payloads:
        return pa.array([], ID_LIST_TYPE)
    parts = [
        np.split(values[1:], [values[0], 2 * values[0]])
        for values in map(_decompress_ints, payloads)
    ]
    word_nos, sizes, ids = map(np.concatenate, zip(*parts))
    lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids)
    return lists.take(np.unique(word_nos, return_index=True)[1])


def _iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))
            pa.default_memory_pool().release_unused()


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, since their high bytes are mostly identical."""
    planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<i4")
