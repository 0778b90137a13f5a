"""Preference pairs for chat training: one shared prompt and two completions with loss masks.

The prompt is the longest common prefix of turns in the chosen and rejected conversations, and is
rendered once. Each completion contains the remaining turns, with a loss mask over the assistant's
text and end-of-turn markers. Loss spans are computed from the turns rather than by searching the
rendered text, so a message that contains template markers cannot shift them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpath.llm.rows import unpacked
from wattpath.llm.tasks import slices_by_bytes, sizes_to_offsets, sanitize_text
from wattpath.llm.vocabulary import Vocabulary, concatenate_lists

SIDES = ("chosen", "rejected")

_EMPTY_TURNS_SQL = "cast(array() AS array<struct<role: string, text: string>>)"
_EMPTY_SPANS_SQL = "cast(array() AS array<struct<start: int, end: int>>)"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Render a turn's role header, which is supplied to the model rather than generated."""
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """Render a turn's text followed by the end-of-turn marker."""
        return F.concat(turn["text"], F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self.header(turn), self.body(turn))
        )
        return F.array_join(rendered, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return half-open code point ranges of ``trained_role`` turn bodies in :meth:`render`."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["size"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            appended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("size"), spans.alias("spans"))

        initial = F.struct(
            F.lit(0).alias("size"), F.expr(_EMPTY_SPANS_SQL).alias("spans")
        )
        return F.aggregate(turns, initial, add_turn)["spans"]


def aggregate_conversations(turns: DataFrame) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id`` and ``turns``.

    A conversation is one training example, so it must fit in a row. Rows are deduplicated, with
    partial aggregation before the only shuffle. Ties on turn number are broken by role and text,
    and null turn numbers sort last. Turns with a null ``conv_id`` are dropped.
    """
    valid_turns = turns.select("conv_id", "turn", "role", "text").filter(
        "conv_id IS NOT NULL"
    )
    is_unnumbered = F.isnull("turn").alias("unnumbered")
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(is_unnumbered, "turn", "role", "text"))
    )
    messages = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    return valid_turns.groupBy("conv_id").agg(messages.alias("turns"))


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each pair of conversations into a prompt and two completions, without a shuffle.

    Roles are trimmed and lower-cased; texts are compared as is. Null texts become empty strings,
    null roles become ``template.missing_role``, and null conversations have no turns. Each input
    row produces one output row. Other columns pass through unless an output column replaces them.

    Args:
        pairs: ``chosen`` and ``rejected``, arrays of structs with ``role`` and ``text``.

    Returns:
        ``n_prompt_turns`` and ``prompt``; ``chosen`` and ``rejected`` as rendered completions;
        ``chosen_loss_spans`` and ``rejected_loss_spans``; and ``trainable``, which is true if both
        completions start with a turn of the trained role. If one side is a prefix of the other, or
        equal to it, its completion is empty.
    """

    def normalize_turn(turn: Column) -> Column:
        role = F.coalesce(F.lower(F.trim(turn["role"])), F.lit(template.missing_role))
        return F.struct(
            sanitize_text(role).alias("role"), sanitize_text(turn["text"]).alias("text")
        )

    side_cols = [
        F.coalesce(F.transform(s, normalize_turn), F.expr(_EMPTY_TURNS_SQL)).alias(s)
        for s in SIDES
    ]
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False
    )
    n_shared = F.col("n_shared")
    split_pairs = (
        pairs.select(F.struct("*").alias("row"), *side_cols)
        .withColumn("n_shared", F.array_position(turn_matches, False).cast("int") - 1)
        .withColumn("shared", F.slice("chosen", 1, n_shared))
        .withColumns({s: F.slice(s, n_shared + 1, F.size(s)) for s in SIDES})
    )
    starts_with_trained_role = [
        F.get(s, 0)["role"].eqNullSafe(template.trained_role) for s in SIDES
    ]
    return unpacked(
        split_pairs,
        n_prompt_turns=n_shared,
        prompt=template.render(F.col("shared")),
        **{side: template.render(F.col(side)) for side in SIDES},
        **{f"{side}_loss_spans": template.loss_spans(F.col(side)) for side in SIDES},
        trainable=starts_with_trained_role[0] & starts_with_trained_role[1],
    )


def tokenize_preferences(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prompt_ids``, plus ``<side>_ids`` and a binary ``<side>_loss_mask`` for each side.

    Texts are split at loss span boundaries before encoding, so no token is partially masked.
    Template markers are encoded as ordinary text. Existing columns with these names are replaced.
    """

    @F.arrow_udf("struct<ids: array<int>, mask: array<tinyint>>")
    def tokenize_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(_tokenize_with_loss_mask(texts, spans, vocabulary))
        )

    tokenized = formatted.select(
        F.struct("*").alias("row"),
        tokenize_udf("prompt", F.expr(_EMPTY_SPANS_SQL)).alias("prompt"),
        *(tokenize_udf(side, f"{side}_loss_spans").alias(side) for side in SIDES),
    )
    return unpacked(
        tokenized,
        **{f"{part}_ids": F.col(part)["ids"] for part in ("prompt", *SIDES)},
        **{f"{side}_loss_mask": F.col(side)["mask"] for side in SIDES},
    )


def _tokenize_with_loss_mask(
    texts: pa.Array, spans: pa.Array, vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    for batch_slice in slices_by_bytes(texts):
        segments = []
        segment_flags = []
        segment_counts = []
        for text, text_spans in zip(
            texts[batch_slice].to_pylist(), spans[batch_slice].to_pylist()
        ):
            boundaries = [
                0,
                *(pos for span in text_spans for pos in (span["start"], span["end"])),
                len(text),
            ]
            segments += [text[start:end] for start, end in pairwise(boundaries)]
            segment_flags += [0, 1] * len(text_spans) + [0]
            segment_counts.append(len(boundaries) - 1)
        segment_tokens = vocabulary.encode_texts(pa.array(segments, pa.string()))
        ids = concatenate_lists(segment_tokens, sizes_to_offsets(segment_counts))
        token_flags = np.repeat(
            np.array(segment_flags, np.int8), segment_tokens.value_lengths().to_numpy()
        )
        mask = pa.ListArray.from_arrays(ids.offsets, token_flags)
        yield pa.StructArray.from_arrays([ids, mask], ["ids", "mask"])
