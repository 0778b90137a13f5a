import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, plain_encoding
from wattpath.llm.token_counts import apply_edits, count_tokens
from wattpath.workspace import stage

EDIT_SCHEMA = "doc_id long, start long, n_deleted long, inserted string"
# Synthetic fragments that shift pre-token boundaries when concatenated.
FRAGMENTS = [
    "'",
    "s",
    "l",
    "ll",
    "r",
    "e",
    " ",
    "  ",
    "\n",
    "the",
    "é",
    "漢",
    "🙂",
    "12",
    ".",
]


def reference_apply_edits(text, edits):
    deleted_positions = set()
    insertions = [""] * (len(text) + 1)
    for start, n_deleted, _ in edits:
        deleted_positions.update(range(start, min(start + (n_deleted or 0), len(text))))
    for start, inserted in sorted(
        {(max(start, 0), inserted or "") for start, _, inserted in edits}
    ):
        insertions[min(start, len(text))] += inserted
    remaining_chars = [
        "" if i in deleted_positions else char for i, char in enumerate(text)
    ]
    return "".join(
        inserted + char for inserted, char in zip(insertions, [*remaining_chars, ""])
    )


def n_tokens(text):
    return len(plain_encoding().encode_ordinary(text))


def test_incremental_counts_match_full_retokenization(spark, vocabulary):
    rng = random.Random(0)

    def make_random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    def make_random_edits(text):
        starts = [rng.randint(-1, len(text) + 1) for _ in range(rng.randint(0, 4))]
        return [
            (start, rng.choice([0, 1, 2, 15]), make_random_text(rng.choice([1, 20])))
            for start in starts
        ]

    texts = {doc_id: make_random_text(60) for doc_id in range(2000)}
    documents = spark.createDataFrame(texts.items(), "doc_id long, text string")
    counts_df = count_tokens(documents, vocabulary, leaf_words=1)
    for leaf_words in (1, 2, 1):
        patches = {doc_id: make_random_edits(text) for doc_id, text in texts.items()}
        edits = spark.createDataFrame(
            [(i, *e) for i, patch in patches.items() for e in patch], EDIT_SCHEMA
        )
        counts_df = stage(
            apply_edits(counts_df, edits, vocabulary, leaf_words=leaf_words)
        )
        rows = counts_df.collect()
        assert len(rows) == len(texts)
        for row in rows:
            previous_count = n_tokens(texts[row.doc_id])
            text = texts[row.doc_id] = reference_apply_edits(
                texts[row.doc_id], patches[row.doc_id]
            )
            assert (row.text, row.n_tokens) == (text, n_tokens(text))
            assert (row.token_change, row.char_sums[1]) == (
                row.n_tokens - previous_count,
                len(text),
            )
            sums = row.token_sums
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_handles_edge_case_rows_and_edits(spark, odd, vocabulary):
    patches = {
        2: [(5, 5, "new")],
        5: [(0, 2**62, None)],
        6: [(3, None, "x"), (3, None, "x"), (3, -4, "a")],
        8: [(400_000, 10, " it's")],
    }
    rows = [(i, *edit) for i, patch in patches.items() for edit in patch]
    rows += [(None, 0, 9, "x"), (1, None, 9, "x"), (99, 0, 0, "")]
    edits = spark.createDataFrame(rows, EDIT_SCHEMA)
    edits = edits.withColumns(
        {name: F.lit(0) for name in ("text", "patch", "at", "end", "new")}
    )
    actual = apply_edits(count_tokens(odd, vocabulary), edits, vocabulary).collect()
    texts = [
        (i, reference_apply_edits(text or "", patches.get(i, [])))
        for i, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(row[:3] for row in actual) == Counter(
        (i, t, n_tokens(t)) for i, t in texts
    )
    n_encoded_chars = {row.doc_id: row.n_encoded_chars for row in actual}
    assert n_encoded_chars[1] == 0 and 0 < n_encoded_chars[8] < 1000


def test_empty_input_produces_no_rows(spark, empty, vocabulary):
    edits = spark.createDataFrame([], EDIT_SCHEMA)
    assert (
        apply_edits(count_tokens(empty, vocabulary), edits, vocabulary).collect() == []
    )
