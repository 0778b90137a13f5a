import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, data_dir, prose, tokenizer_file
from wattpath.llm import word_tokens
from wattpath.llm.genetic import Island
from wattpath.llm.packing import EvolutionSettings, pack_documents, pack_items
from wattpath.llm.queries import build_packed_corpus, packed_pieces, read_table

# These fit exactly into 12 bins of capacity 100 (40 + 30 + 30), but best-fit decreasing needs 14.
ADVERSARIAL_SIZES = [40] * 12 + [30] * 24


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def reference_pieces(tokenizer, rows, capacity):
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def assert_same_ids(encoder, tokenizer, text):
    ids = np.frombuffer(encoder.encode([text.encode()])[0].as_py(), "<u4")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_crossover_injects_whole_bins_and_places_every_item_once():
    sizes = np.array(ADVERSARIAL_SIZES)
    island = Island(sizes, 100, np.random.default_rng(0))
    (recipient,), donor = island.founders(1), np.arange(36) % 12
    child = island.cross(recipient, donor)
    assert (
        0 < np.bincount(child, sizes).min() and np.bincount(child, sizes).max() <= 100
    )
    assert sum(len(set(child[donor == bin_id])) == 1 for bin_id in range(12)) >= 4


def test_genetic_packing_beats_best_fit_regardless_of_partitioning(spark):
    items_df = spark.createDataFrame(
        list(enumerate(ADVERSARIAL_SIZES)), "item long, length long"
    )
    evolution = EvolutionSettings(children_per_epoch=150)
    rows = pack_items(items_df, 100, evolution).join(items_df, "item").collect()
    assert len(rows) == 36 and count_sequences(rows, 100) == 12
    repartitioned_rows = (
        pack_items(items_df.repartition(3), 100, evolution)
        .join(items_df, "item")
        .collect()
    )
    assert sorted(repartitioned_rows) == sorted(rows)


def test_packs_edge_case_documents_without_losing_tokens(odd, tokenizer):
    packed = pack_documents(
        odd,
        tokenizer_file("word_bpe_49k.json"),
        capacity=256,
        end_id=1,
        evolution=EvolutionSettings(cohort_size=200),
    )
    rows = packed.placed("doc_id", "piece", "start", "length", "ids").collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_pieces(tokenizer, EDGE_CASE_ROWS, 256)
    )
    sequences = {row.sequence_id: row.ids for row in packed.sequences().collect()}
    assert len(sequences) == count_sequences(rows, 256)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_empty_input_returns_no_sequences(empty):
    assert build_packed_corpus(empty).sequences().collect() == []


def test_word_cache_eviction_preserves_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(word_tokens, "MAX_REMEMBERED_WORDS", 50)
    encoder = word_tokens.WordEncoder(tokenizer.to_str())
    for text in (prose(seed, 200) for seed in range(5)):
        assert_same_ids(encoder, tokenizer, text)


def test_word_encoder_matches_full_tokenizer(tokenizer):
    rng = random.Random(0)
    encoder = word_tokens.WordEncoder(tokenizer.to_str())
    fragments = [
        *"aeJSÉßÿ×İΣ\u030c'1.,!#<   \n\x1c\xa0",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(2000):
        assert_same_ids(
            encoder, tokenizer, "".join(rng.choices(fragments, k=rng.randrange(12)))
        )


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        word_tokens.WordEncoder(
            Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).to_str()
        )


def test_packed_pieces_is_within_one_sequence_of_lower_bound(spark, tokenizer):
    rows = packed_pieces(spark, data_dir("sf0.01")).collect()
    documents = read_table(spark, data_dir("sf0.01"), "documents").collect()
    expected = [
        (*p[:4], zlib.crc32(p[4])) for p in reference_pieces(tokenizer, documents, 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )
