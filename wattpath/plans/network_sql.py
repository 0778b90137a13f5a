"""DuckDB SQL for the results of :mod:`wattpath.plans.network`."""

from wattpath.plans.shared_sql import (
    COSTED_CTE,
    CSV_FIELDS,
    IN_BBOX,
    LINKED_CTE,
    PRIOR_VARIANCE,
    TOTALS_CTE,
    typed_fields,
)
from wattpath.sources.tables import MEASURE_COLUMNS, SEGMENT_COLUMNS

_IS_MISSING = {
    name: f"coalesce(isnan({name}::DOUBLE), true)" for name in SEGMENT_COLUMNS
}
_N_MISSING = " + ".join(f"{is_missing}::INT" for is_missing in _IS_MISSING.values())

READ_TYPED_CSV = f"""
SELECT line_id, {typed_fields(range(1, 11))}
FROM (SELECT line_id, {CSV_FIELDS} AS fields FROM segment_lines WHERE trim(line, ' ') <> '')
"""

_FIELDS_BY_NAME = typed_fields(
    [f"list_position(names, '{name}') + 1" for name in SEGMENT_COLUMNS]
)

READ_HEADER_CSV = f"""
WITH records AS (SELECT *, {CSV_FIELDS} AS fields FROM export_lines),
headers AS (
    SELECT file_name, arg_min(line, line_id) AS header, arg_min(fields, line_id)[2:] AS names
    FROM records GROUP BY file_name)
SELECT line_id, file_name, {_FIELDS_BY_NAME}
FROM records JOIN headers USING (file_name)
WHERE trim(line, ' ') <> '' AND line <> header
  AND list_has_all(names, ['from_id', 'to_id', 'from_y', 'from_x', 'mean_consumption'])
"""

COMPLETE_LINES = f"FROM ({READ_TYPED_CSV}) WHERE COLUMNS(*) IS NOT NULL"

LOAD_TYPED_NETWORK = f"""
SELECT DISTINCT from_id, to_id, from_y, from_x, to_y, to_x, length, mean_consumption AS mean,
       {PRIOR_VARIANCE} AS variance, {PRIOR_VARIANCE} AS noise_variance
FROM ({COMPLETE_LINES}) JOIN map_regions ON region_name = 'metro' AND {IN_BBOX}
"""

LOAD_HEADER_NETWORK = f"""
SELECT line_id, from_id, to_id, mean_consumption AS mean,
       {PRIOR_VARIANCE} AS variance, {PRIOR_VARIANCE} AS noise_variance
FROM ({READ_HEADER_CSV}) JOIN map_regions ON region_name = 'centre' AND {IN_BBOX}
WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND mean_consumption IS NOT NULL
"""

LEARN_SURVEY_COSTS = f"""
WITH {TOTALS_CTE}, lines AS (SELECT *, {CSV_FIELDS} AS fields FROM export_lines),
headers AS (SELECT file_name, arg_min(fields, line_id)[2:] AS names FROM lines GROUP BY file_name),
records AS (
    SELECT *, row_number() OVER (PARTITION BY from_id, to_id ORDER BY line_id) AS k
    FROM (SELECT line_id, {_FIELDS_BY_NAME} FROM lines JOIN headers USING (file_name))
    WHERE from_id IS NOT NULL AND to_id IS NOT NULL),
known AS (
    SELECT segment_id, from_id, to_id,
           row_number() OVER (PARTITION BY from_id, to_id ORDER BY segment_id) AS k
    FROM road_segments),
observed AS (
    SELECT *, if(mean_consumption = 0, 0, coalesce(n, 0)) AS n_obs
    FROM records LEFT JOIN known USING (from_id, to_id, k) LEFT JOIN totals USING (segment_id)
    WHERE mean_consumption IS NOT NULL)
SELECT line_id, segment_id, from_id, to_id,
       (mean_consumption + if(n_obs > 0, total, 0)) / (n_obs + 1) AS mean,
       {PRIOR_VARIANCE} / (n_obs + 1) AS variance, {PRIOR_VARIANCE} AS noise_variance, n_obs
FROM observed
"""

_MERGED_MEASURES = ", ".join(
    f"coalesce(w.{name}, r.{name}) AS {name}" for name in MEASURE_COLUMNS
)

MERGE_NETWORK_DELIVERY = f"""
WITH winners AS (
    FROM ({COMPLETE_LINES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY from_id, to_id))
SELECT segment_id, from_id, to_id, {_MERGED_MEASURES},
       CASE WHEN line_id IS NULL THEN 'kept' WHEN segment_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS change
FROM road_segments r FULL JOIN winners w USING (from_id, to_id)
"""

DROP_INCOMPLETE = f"SELECT * FROM road_segments WHERE {_N_MISSING} = 0"

SEGMENT_QUALITY_REPORT = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name,
       count(*) FILTER ({name} IS NULL) AS n_null,
       count(*) FILTER (isnan({name}::DOUBLE)) AS n_nan,
       count(*) FILTER (isinf({name}::DOUBLE)) AS n_infinite,
       count(*) FILTER (isfinite({name}::DOUBLE) AND {name} < 0) AS n_negative,
       count(*) FILTER ({name} = 0) AS n_zero,
       count(*) FILTER ({is_missing} AND {_N_MISSING} = 1) AS n_only_fault
FROM road_segments
""" for name, is_missing in _IS_MISSING.items())

FILTER_BBOX = f"""
SELECT region_name, segment_id, from_id, to_id,
       if(isfinite(to_x) AND isfinite(to_y),
          to_x <= min_x OR to_x >= max_x OR to_y <= min_y OR to_y >= max_y, NULL) AS leaves_box
FROM road_segments JOIN map_regions ON {IN_BBOX}
"""

TO_EDGES = f"""
WITH {COSTED_CTE}
SELECT segment_id,
       concat_ws('-', from_id, to_id, row_number() OVER (pair ORDER BY segment_id)) AS edge_id,
       from_id, to_id, mean_consumption AS cost, count(*) OVER pair AS n_parallel
FROM costed WINDOW pair AS (PARTITION BY from_id, to_id)
"""

DISTINCT_SEGMENTS = f"""
SELECT min(segment_id) AS segment_id, from_id, to_id, length, mean_consumption,
       from_y, from_x, to_y, to_x, count(*) AS n_rows
FROM ({DROP_INCOMPLETE}) GROUP BY ALL
"""

GRAPH_VERTICES = f"""
WITH {LINKED_CTE}
SELECT id, coalesce(n_out, 0) AS out_degree, coalesce(n_in, 0) AS in_degree
FROM (SELECT from_id AS id, count(*) AS n_out FROM linked GROUP BY ALL)
FULL JOIN (SELECT to_id AS id, count(*) AS n_in FROM linked GROUP BY ALL) USING (id)
"""

GRAPH_SIZE = f"""
WITH {LINKED_CTE}
SELECT region_name, count(segment_id) AS n_edges,
       len(list_distinct(list(from_id) || list(to_id))) AS n_vertices,
       count(DISTINCT from_id || '>' || to_id) AS n_pairs
FROM map_regions LEFT JOIN linked ON {IN_BBOX} GROUP BY region_name
"""

EDGE_TRIPLETS = f"""
WITH {LINKED_CTE}
SELECT segment_id, from_id, to_id,
       a.elevation AS from_elevation, a.district AS from_district, a.label AS from_label,
       b.elevation AS to_elevation, b.district AS to_district, b.label AS to_label
FROM linked
LEFT JOIN junctions a ON a.junction_id = from_id LEFT JOIN junctions b ON b.junction_id = to_id
"""

REGION_COMPONENTS = f"""
WITH RECURSIVE {LINKED_CTE},
cropped AS (SELECT region_name, from_id, to_id FROM linked JOIN map_regions ON {IN_BBOX}),
links AS MATERIALIZED (
    FROM (FROM cropped UNION SELECT region_name, to_id, from_id FROM cropped)),
members(region_name, id, component_id) USING KEY (region_name, id) AS (
    SELECT DISTINCT region_name, from_id, from_id FROM links
    UNION ALL
    SELECT l.region_name, l.to_id, min(m.component_id)
    FROM members m
    JOIN links l ON l.region_name = m.region_name AND l.from_id = m.id
    JOIN recurring.members known ON known.region_name = l.region_name AND known.id = l.to_id
    WHERE m.component_id < known.component_id GROUP BY ALL),
degrees AS (SELECT region_name, from_id AS id, count(*) AS n FROM cropped GROUP BY ALL)
SELECT region_name, component_id, count(*) AS n_vertices, sum(n)::BIGINT AS n_edges,
       bool_or(id = source_id) AS has_source, bool_or(id = target_id) AS has_target
FROM members LEFT JOIN degrees USING (region_name, id) JOIN map_regions USING (region_name)
GROUP BY ALL
"""
