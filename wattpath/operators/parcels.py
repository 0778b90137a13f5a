"""Batch many small rows into a few serialized messages, each addressed to a search unit.

Spark spends microseconds on every nested row that it shuffles, stores or passes to Python, and a
search does all three in each step. A serialized batch costs little more than a memory copy.
"""

import numpy as np
import pyarrow as pa

# Larger tables are split into messages of about this size, before compression.
PARCEL_BYTES = 16 * 2**20

PARCEL_SCHEMA = pa.schema(
    [
        ("unit", pa.int64()),
        ("kind", pa.string()),
        ("step", pa.int32()),
        ("content", pa.binary()),
    ]
)


def pack_messages(
    kind: str, table: pa.Table, units: int | np.ndarray, step: int = 0
) -> pa.Table:
    """Serialize rows into messages tagged with ``step``, for a single unit or one unit per row."""
    messages = []
    units = np.broadcast_to(units, table.num_rows)
    order = np.argsort(units, kind="stable")
    batch_size = max(
        1, table.num_rows * PARCEL_BYTES // max(1, table.get_total_buffer_size())
    )
    for indices in np.split(order, np.flatnonzero(np.diff(units[order])) + 1):
        for start in range(0, len(indices), batch_size):
            content = to_bytes(take_rows(table, indices[start : start + batch_size]))
            messages.append(
                dict(unit=units[indices[0]], kind=kind, step=step, content=content)
            )
    return pa.Table.from_pylist(messages, PARCEL_SCHEMA)


def take_rows(table: pa.Table, indices: np.ndarray) -> pa.Table:
    """Select rows by non-empty, strictly increasing ``indices``; zero-copy if contiguous."""
    if indices[-1] - indices[0] < len(indices):
        return table.slice(indices[0], len(indices))
    return table.take(indices)


def unpack_messages(messages: pa.Table, *kinds: str) -> list[pa.Table]:
    """Deserialize each message of the given ``kinds`` into a table."""
    payloads = zip(messages["kind"].to_pylist(), messages["content"])
    return [from_bytes(content) for kind, content in payloads if kind in kinds]


def to_bytes(table: pa.Table) -> bytes:
    """Serialize a table to a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(content: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by :func:`to_bytes`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_all()
