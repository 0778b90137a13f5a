"""Near-duplicate detection by SimHash and covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are deduplicated, then bucketed under ``2^(radius + 1) - 1`` masks. Any two within the
Hamming radius collide under at least one mask, so there are no false negatives. Buckets up to a
fixed size are verified by pairwise comparison. Oversized buckets are split recursively on their
unused bits, which preserves the guarantee. Buckets emit a spanning forest rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattpath.llm.components import find_connected_components
from wattpath.llm.rows import add_row_keys, drop_rows_by_key
from wattpath.llm.tasks import map_texts, configure_executors
from wattpath.skew import skew_aware_join
from wattpath.workspace import measured, stage

HASH_SEED = 42
MAX_BUCKET = 1024

_SHINGLES_PER_STEP = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in the XXH64
    of more than half of the shingles, including duplicates. A text shorter than ``shingle_words``
    is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array([_simhash(text, shingle_words) for text in texts], pa.int64())

    return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Texts without words all have fingerprint 0 and get no special handling. Rows are matched on
    text alone, even when ids are null or duplicated. Other columns are ignored.

    Returns:
        ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every row. The component id is
        the group's minimum id, or null if all its ids are null. Empty input gives no rows.
    """
    members = _assign_duplicate_groups(
        add_row_keys(documents, "doc_id"), shingle_words, radius
    )
    return members.select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from :func:`find_near_duplicate_groups`.

    The retained row has the group's minimum ``doc_id``, with nulls ordered last.
    """
    keyed_df = add_row_keys(documents, "doc_id")
    return drop_rows_by_key(
        keyed_df,
        _assign_duplicate_groups(keyed_df, shingle_words, radius).filter(
            "key != leader"
        ),
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit masks such that any ``radius`` free bits are all unset in some mask.

    Every mask includes ``fixed_bits``. Each free bit gets a non-zero binary vector of length
    ``radius + 1``, and mask ``v`` includes the bits whose vector has an odd dot product with ``v``.
    No ``radius`` vectors can span the whole space, so some ``v`` is orthogonal to all of them.
    """
    # Unit vectors come first, so that every mask gains a bit while more than `radius` are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << n for n in range(63)), -(1 << 63))
        if not fixed_bits & bit
    ]
    bit_vectors = [(bit, vectors[n % len(vectors)]) for n, bit in enumerate(free_bits)]
    return [
        fixed_bits | sum(bit for bit, u in bit_vectors if (u & v).bit_count() % 2)
        for v in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges (``high``, ``low``) with the connectivity of all pairs within ``radius`` bits.

    Args:
        fingerprints: one row per distinct ``fingerprint``.
        max_bucket: the maximum bucket size for pairwise comparison.
    """
    if not 1 <= 2**radius <= max_bucket:
        raise ValueError("radius must lie between 0 and log2(max_bucket)")
    configure_executors()
    bucket_cols = ["mask", "masked"]
    is_oversized = F.col("count") > max_bucket
    masks_to_refine = F.collect_set(F.when(is_oversized, F.col("mask"))).alias("masks")

    entries = fingerprints.select(
        "fingerprint", F.explode(_covering_masks_array(radius, 0)).alias("mask")
    )
    candidates_by_level = []
    while True:
        entries = entries.withColumn("masked", F.expr("fingerprint & mask"))
        collisions = skew_aware_join(
            entries,
            entries.groupBy(bucket_cols).count().filter("count > 1"),
            bucket_cols,
        )
        collisions, metrics = measured(stage, collisions, masks_to_refine)
        candidates_by_level.append(collisions.filter(~is_oversized))
        if not metrics["masks"]:
            break
        refined_masks = F.map_from_arrays(
            _long_array_literal(metrics["masks"]),
            F.array(
                *(_covering_masks_array(radius, mask) for mask in metrics["masks"])
            ),
        )
        entries = collisions.filter(is_oversized).withColumn(
            "mask", F.explode(refined_masks[F.col("mask")])
        )
        entries = entries.select("fingerprint", "mask").distinct()

    members = F.collect_list("fingerprint").alias("members")
    buckets = [
        level.groupBy(bucket_cols).agg(members).select("members")
        for level in candidates_by_level
    ]
    return reduce(DataFrame.union, buckets).mapInArrow(
        partial(_spanning_edges, radius), "high long, low long"
    )


def _assign_duplicate_groups(
    keyed_df: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's canonical key)."""
    hashed = fingerprint(F.col("row.text"), shingle_words).alias("fingerprint")
    hashed = stage(keyed_df.select("key", hashed))
    sort_key = F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    fingerprints = stage(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
    )

    roots = find_connected_components(link_fingerprints(fingerprints, radius))
    components = fingerprints.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "claim", F.coalesce("root", "fingerprint").alias("root"))
    canonical_keys = components.groupBy("root").agg(
        F.min("claim")["key"].alias("leader")
    )
    canonical_lookup = skew_aware_join(components, canonical_keys, "root").select(
        "fingerprint", "leader"
    )
    return skew_aware_join(hashed, canonical_lookup, "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the minimum of its connected component within the bucket."""
    for batch in batches:
        highs, lows = [], []
        for bucket in batch["members"]:
            members = np.sort(bucket.values.to_numpy())
            adjacency = (
                np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
            )
            labels = adjacency.argmax(axis=1)
            prev_labels = np.arange(len(members))
            while (labels != prev_labels).any():
                labels, prev_labels = (
                    labels[np.where(adjacency, labels, len(members)).min(axis=1)],
                    labels,
                )
            is_non_root = members[labels] < members
            highs.append(members[is_non_root])
            lows.append(members[labels[is_non_root]])
        yield pa.record_batch(
            {"high": np.concatenate(highs), "low": np.concatenate(lows)}
        )


def _covering_masks_array(radius: int, fixed_bits: int) -> Column:
    return _long_array_literal(build_covering_masks(radius, fixed_bits))


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
