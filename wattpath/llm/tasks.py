"""Shared helpers for Python tasks: code distribution, batch slicing and flat byte buffers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattpath.files import write_bytes
from wattpath.workspace import get_shared_folder

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_executors() -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    A task holds several off-heap copies of a batch, so Spark's default of 64 MB would use a few
    hundred MB per core on full documents.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    _ship_package_once(spark.sparkContext.applicationId)


@cache
def _ship_package_once(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/{package_dir.name}-{application_id}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def partition_count_for_groups(spark: SparkSession, n_groups: int) -> int:
    """Return a partition count for small but expensive groups that Spark would coalesce by size."""
    return max(1, min(n_groups, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string, and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def encode_utf8(text: Column) -> Column:
    """Return the result of :func:`sanitize_text` as UTF-8 bytes."""
    return sanitize_text(text).cast("binary")


def map_texts(
    text: Column, batch_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Compute one value per text with an Arrow UDF, in slices of about ``SLICE_BYTES`` of UTF-8."""
    configure_executors()

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in slices_by_bytes(texts):
                yield batch_fn(texts[span].to_pylist())
            release_memory()

    return apply(encode_utf8(text))


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of at most ``SLICE_BYTES`` plus one value."""
    return slices_by_size(pc.binary_length(values).to_numpy(), SLICE_BYTES)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a non-null column, using :func:`slices_by_bytes`."""
    return (batch[span] for batch in batches for span in slices_by_bytes(batch[column]))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose total size, excluding the last item, is below ``limit``."""
    _, starts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of :func:`flatten_bytes` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
