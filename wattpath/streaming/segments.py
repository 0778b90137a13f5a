"""Assign incoming segments to existing k-means clusters."""

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame

from wattpath.functions.geo import Box
from wattpath.operators.clustering import coordinate_features, assign_nearest_centres
from wattpath.operators.segments import drop_incomplete, filter_bbox
from wattpath.sources.segment_csv import parse_positional
from wattpath.sources.versioned import VersionedTable
from wattpath.streaming.job import StreamJob, format_batch_tag


def assign_segments_to_clusters(
    lines_df: DataFrame, model_path: str, bbox: Box, output_dir: str
) -> StreamJob:
    """Append complete CSV records in ``bbox`` to ``<output_dir>/segments``, partitioned by cluster.

    Cluster centres are loaded from the saved model and never refitted, so existing assignments
    do not change.
    """
    segments_table = VersionedTable(
        lines_df.sparkSession, f"{output_dir}/segments", partition_by=["cluster"]
    )
    segments_df = filter_bbox(drop_incomplete(parse_positional(lines_df)), bbox)
    clustered_df = assign_nearest_centres(
        coordinate_features(segments_df), KMeansModel.load(model_path)
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments_table.add(batch_df, format_batch_tag(batch_id))

    return StreamJob(clustered_df, output_dir, append_batch, segments_table.read)
