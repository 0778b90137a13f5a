"""Study regions: named bounding boxes, each with the source and target of a route to study."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpath.functions.geo import MAX_LATITUDE, MAX_LONGITUDE, Box, degree_cell
from wattpath.functions.numeric import is_finite
from wattpath.skew import salted_join

_BOUND_COLUMNS = ("min_x", "max_x", "min_y", "max_y")
_AXIS_LIMITS = {"x": MAX_LONGITUDE, "y": MAX_LATITUDE}


@dataclass(frozen=True)
class Region:
    """One row of the regions table."""

    name: str
    box: Box
    source_id: int
    target_id: int


def find_region(regions: DataFrame, name: str) -> Region:
    """Fetch a region by name, so its bounds can be pushed down to the segment scan as literals."""
    row = regions.filter(F.col("region_name") == name).first()
    if row is None:
        raise LookupError(f"there is no region named {name!r}")
    box = Box(**{bound: row[bound] for bound in _BOUND_COLUMNS})
    return Region(name, box, row.source_id, row.target_id)


def crop_to_regions(segments: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per region and segment whose origin is strictly inside the region's box.

    Adds ``region_name``, and ``leaves_box`` where the destination is known. A salted join on
    one-degree grid cells avoids comparing each segment with every box. Segments are first filtered
    by the bounding box of all regions, using literals to allow predicate pushdown.
    """
    extent = regions.selectExpr(
        *(f"{bound[:3]}({bound}) AS {bound}" for bound in _BOUND_COLUMNS)
    )
    segments = segments.filter(
        Box(**extent.first().asDict()).contains("from_x", "from_y")
    )
    boxes = regions.select("region_name", *_BOUND_COLUMNS)
    for axis, limit in _AXIS_LIMITS.items():
        cell_range = F.sequence(
            degree_cell(f"min_{axis}", limit), degree_cell(f"max_{axis}", limit)
        )
        boxes = boxes.withColumn(f"cell_{axis}", F.explode(cell_range))
    cells = {
        f"cell_{axis}": degree_cell(f"from_{axis}", limit)
        for axis, limit in _AXIS_LIMITS.items()
    }
    box = Box(**{bound: F.col(bound) for bound in _BOUND_COLUMNS})
    leaves_box = F.when(is_finite("to_x", "to_y"), ~box.contains("to_x", "to_y"))
    return (
        salted_join(
            segments.withColumns(cells), boxes, list(cells), ["from_x", "from_y"]
        )
        .filter(box.contains("from_x", "from_y"))
        .select("region_name", *segments.columns, leaves_box.alias("leaves_box"))
    )
