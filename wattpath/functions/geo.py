"""Bounding boxes, grid cells and Z-order indexing over longitude (x) and latitude (y)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpath.functions.numeric import ColumnOrName, as_column

MAX_LONGITUDE = 180.0
MAX_LATITUDE = 90.0
# A resolution of about three metres, at which 360 degrees fit into three bytes.
CURVE_STEPS_PER_DEGREE = 2**15

# Parsing a byte's binary digits in base four inserts a zero between its bits, for interleaving.
_BIT_SPREAD_TABLE = tuple(int(f"{byte:b}", 4) for byte in range(256))


@dataclass(frozen=True, kw_only=True)
class Box:
    """A bounding box whose bounds are constants or per-row column expressions."""

    min_x: float | Column
    max_x: float | Column
    min_y: float | Column
    max_y: float | Column

    def contains(self, x: ColumnOrName, y: ColumnOrName) -> Column:
        """Return true for points strictly inside the box, excluding the boundary."""
        x, y = as_column(x), as_column(y)
        return (x > self.min_x) & (x < self.max_x) & (y > self.min_y) & (y < self.max_y)


def degree_cell(coordinate: ColumnOrName, limit: float) -> Column:
    """Return a coordinate's one-degree grid cell, after clamping it to ``[-limit, limit]``."""
    return F.floor(F.greatest(F.least(coordinate, F.lit(limit)), F.lit(-limit)))


def z_order(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a point's Z-order index, which mostly preserves locality, or null if out of range."""
    spread_table = F.expr(f"array{_BIT_SPREAD_TABLE}").cast("array<long>")

    def spread_bits(degrees: Column) -> Column:
        steps = (degrees * CURVE_STEPS_PER_DEGREE).cast("int")
        return sum(
            F.shiftleft(
                spread_table[F.shiftright(steps, shift).bitwiseAND(255)], 2 * shift
            )
            for shift in (0, 8, 16)
        )

    x, y = as_column(x), as_column(y)
    in_range = (F.abs(x) <= MAX_LONGITUDE) & (F.abs(y) <= MAX_LATITUDE)
    return F.when(
        in_range, spread_bits(x + MAX_LONGITUDE) + 2 * spread_bits(y + MAX_LATITUDE)
    )
