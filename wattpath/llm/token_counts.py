"""Incremental token counts that avoid re-encoding full documents after edits.

:func:`count_tokens` builds a segment tree over each document's pre-tokens, in a table that can be
persisted. :func:`apply_edits` finds the leaves affected by a patch, adds the context in which token
boundaries can shift, re-encodes only those regions and updates their ancestors' sums. Its output
has the same schema, so revisions can be chained.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.llm.pretokens import CONTEXT
from wattpath.llm.tasks import split_batches_by_bytes, sanitize_text
from wattpath.llm.token_trees import TokenTree, measure_leaves
from wattpath.llm.vocabulary import Vocabulary
from wattpath.skew import skew_aware_join

LEAF_WORDS = 48

Batches = Iterator[pa.RecordBatch]


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its span in the original text, and its sorted edits."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]

    def edited(self, text: str) -> str:
        return _patch_text(text, self.edits, self.start, self.end)


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, *, leaf_words: int = LEAF_WORDS
) -> DataFrame:
    """Count the tokens in each full ``text``, excluding special tokens. Requires no shuffle.

    Null text is treated as empty and has no tokens. Every row is counted, including those with null
    or duplicate ids. Other columns are ignored, and empty input gives no rows.

    Returns:
        ``doc_id``, ``text``, ``n_tokens``, the segment tree as ``char_sums`` and ``token_sums``,
        and the per-call metrics ``token_change`` and ``n_encoded_chars``.
    """
    texts = documents.select("doc_id", sanitize_text(F.col("text"))).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        partial(_count_token_batches, vocabulary, leaf_words), _output_schema(texts)
    )


def apply_edits(
    token_counts: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    *,
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Apply edits and return all documents with updated counts, in the :func:`count_tokens` schema.

    Offsets are code points in the pre-edit text and are clamped to its bounds. Overlapping
    deletions are merged. Insertions are ordered and deduplicated by start offset, then text. A null
    ``n_deleted`` or ``inserted`` means no deletion or insertion. An edit applies to every row with
    its id; edits with a null start or an unmatched id are ignored.

    Edits are merged before being collected per document. However many rows edit a document's
    characters, its patch has no more entries than its old and new text have characters.

    Args:
        token_counts: the output of :func:`count_tokens` or of this function.
        edits: ``doc_id``, ``start``, ``n_deleted`` and ``inserted``.
    """
    start = F.col("start").cast("long")
    end = F.try_add(start, F.greatest(F.col("n_deleted"), F.lit(0)))
    patches = (
        edits.filter(start.isNotNull())
        .groupBy(
            "doc_id",
            F.greatest(start, F.lit(0)).alias("at"),
            sanitize_text(F.col("inserted")).alias("new"),
        )
        .agg(F.max(end).alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("at", "new", "end"))).alias("patch"))
    )
    state = token_counts.select("doc_id", "text", "char_sums", "token_sums")
    return skew_aware_join(state, patches, "doc_id", "left").mapInArrow(
        partial(_apply_edits_to_batches, vocabulary, leaf_words), _output_schema(state)
    )


def _count_token_batches(
    vocabulary: Vocabulary, leaf_words: int, batches: Batches
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text"):
        trees = list(
            map(TokenTree.of, measure_leaves(batch["text"], vocabulary, leaf_words))
        )
        n_encoded_chars = [tree.char_sums[1] for tree in trees]
        yield _build_counts_batch(
            batch["doc_id"], batch["text"], trees, [0] * len(trees), n_encoded_chars
        )


def _apply_edits_to_batches(
    vocabulary: Vocabulary, leaf_words: int, batches: Batches
) -> Batches:
    for batch in split_batches_by_bytes(batches, "text"):
        texts, *sums = (
            batch[name].to_pylist() for name in ("text", "char_sums", "token_sums")
        )
        trees = list(map(TokenTree, *sums))
        prev_n_tokens = [tree.token_sums[1] for tree in trees]
        n_encoded_chars = [0] * len(trees)
        edited_regions = [
            (row, region, region.edited(texts[row]))
            for row, patch in enumerate(batch["patch"].to_pylist())
            for region in _find_edit_regions(trees[row], patch or [])
        ]
        new_texts = pa.array(
            [new_text for _, _, new_text in edited_regions], pa.string()
        )
        leaves = measure_leaves(new_texts, vocabulary, leaf_words)
        replacements = [[] for _ in texts]
        # Replace right to left, so that added leaves do not shift the indices of pending regions.
        for (row, region, new_text), new_leaves in zip(
            reversed(edited_regions), reversed(leaves)
        ):
            trees[row] = trees[row].replace(region.first, region.last, new_leaves)
            replacements[row].append((region.start, region.end, new_text))
            n_encoded_chars[row] += len(new_text)
        texts = [
            _patch_text(text, edits[::-1], 0, len(text))
            for text, edits in zip(texts, replacements)
        ]
        yield _build_counts_batch(
            batch["doc_id"],
            pa.array(texts, pa.string()),
            trees,
            prev_n_tokens,
            n_encoded_chars,
        )


def _find_edit_regions(tree: TokenTree, patch: list[dict]) -> list[_EditRegion]:
    """Return the disjoint ranges of leaves within ``CONTEXT`` characters of an edit."""
    n_chars, regions = tree.char_sums[1], []
    for edit in patch:
        edit_start = min(edit["at"], n_chars)
        edit_end = min(max(edit["end"] or 0, edit_start), n_chars)
        first_leaf, start, _ = tree.find(max(edit_start - CONTEXT, 0))
        last_leaf, _, end = tree.find(max(min(edit_end + CONTEXT, n_chars) - 1, 0))
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, last_leaf, start, end, []))
        region = regions[-1]
        region.last, region.end = max(region.last, last_leaf), max(region.end, end)
        region.edits.append((edit_start, edit_end, edit["new"]))
    return regions


def _patch_text(
    text: str, edits: list[tuple[int, int, str]], start: int, end: int
) -> str:
    """Return ``text[start:end]`` with the ``(edit_start, edit_end, new_text)`` edits applied."""
    parts = []
    for edit_start, edit_end, new_text in edits:
        parts += [text[start:edit_start], new_text]
        start = max(start, edit_end)
    return "".join([*parts, text[start:end]])


def _build_counts_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    trees: list[TokenTree],
    prev_n_tokens: list[int],
    n_encoded_chars: list[int],
) -> pa.RecordBatch:
    n_tokens = [tree.token_sums[1] for tree in trees]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "n_tokens": n_tokens,
            "char_sums": pa.array(
                [tree.char_sums for tree in trees], pa.list_(pa.int32())
            ),
            "token_sums": pa.array(
                [tree.token_sums for tree in trees], pa.list_(pa.int32())
            ),
            "token_change": [
                current - prev for current, prev in zip(n_tokens, prev_n_tokens)
            ],
            "n_encoded_chars": n_encoded_chars,
        }
    )


def _output_schema(df: DataFrame) -> str:
    return (
        f"doc_id {df.schema['doc_id'].dataType.simpleString()}, text string, n_tokens long, "
        "char_sums array<int>, token_sums array<int>, token_change long, n_encoded_chars long"
    )
