from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, data_dir, plain_encoding
from wattpath.llm.byte_bpe import decode_ids, encode_documents
from wattpath.llm.pretokens import SPLIT_PATTERN, split_pretokens
from wattpath.llm.queries import byte_bpe_round_trip, read_table
from wattpath.llm.vocabulary import Vocabulary


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text("'''strevmlld  \n  \x1c\x00é漢🙂1½.", max_size=12), max_size=4))
def test_pretokens_match_split_pattern(texts):
    pretokens, offsets = split_pretokens(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(offsets, pretokens.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_scripts(vocabulary):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 11)]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)} " for code_point in code_points
    )
    assert vocabulary.encode_texts(pa.array([text]))[
        0
    ].as_py() == plain_encoding().encode(text)


@pytest.mark.parametrize("block_bytes", [1, 1 << 25])
def test_edge_case_rows_round_trip(odd, vocabulary, configure, block_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1000})
    encoded_df = encode_documents(odd.union(odd), vocabulary, block_bytes=block_bytes)
    rows = encoded_df.withColumn(
        "text", decode_ids(F.col("token_ids"), vocabulary)
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [
        (i, tuple(plain_encoding().encode_ordinary(t)), t.encode()) for i, t in texts
    ]
    assert Counter((i, tuple(ids), text) for i, ids, text in rows) == Counter(
        expected * 2
    )


def test_each_distinct_word_is_encoded_once(spark, vocabulary, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingVocabulary(Vocabulary):
        def encode_words(self, words):
            n_encoded.add(len(words))
            return super().encode_words(words)

    docs_df = spark.range(40).selectExpr(
        "id AS doc_id", "if(id > 9, 'the same ' || id, '') AS text"
    )
    rows = encode_documents(
        docs_df, CountingVocabulary(vocabulary.content), block_bytes=1
    ).collect()
    assert (len(rows), n_encoded.value) == (40, 32)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[64], [], None, [64, None], [50_256], [-1]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = ids_df.select(decode_ids(F.col("ids"), vocabulary)).collect()
    assert [row[0] for row in decoded] == [b"a", b"", None, None, None, None]


def test_empty_input_returns_no_rows(empty, vocabulary):
    assert encode_documents(empty, vocabulary).collect() == []


def test_byte_bpe_round_trip_matches_tiktoken(spark):
    def build_expected_row(doc_id, text, *_):
        ids = plain_encoding().encode_ordinary(text)
        hashes = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *hashes

    documents = read_table(spark, data_dir("sf0.01"), "documents").collect()
    actual = byte_bpe_round_trip(spark, data_dir("sf0.01")).collect()
    assert sorted(actual) == sorted(build_expected_row(*row) for row in documents)
