"""DuckDB SQL for the results of :mod:`wattpath.plans.layouts`."""

from wattpath.plans.shared_sql import GRID_PART, LINKED_CTE, VISITS_CTE, vertex_hash

COORDINATE_FEATURES = """
SELECT segment_id, [from_y, from_x, to_y, to_x] AS features FROM road_segments
WHERE isfinite(from_y) AND isfinite(from_x) AND isfinite(to_y) AND isfinite(to_x)
"""

ATTACH_CLUSTERS = """
SELECT DISTINCT segment_id, district AS cluster, from_id, to_id
FROM road_segments JOIN junctions ON y = from_y AND x = from_x
WHERE isfinite(y) AND isfinite(x) AND district IS NOT NULL
"""

LAYOUT_BY_CLUSTER = f"""
WITH {LINKED_CTE}
SELECT segment_id, from_id, to_id, mean_consumption, coalesce(district, -1) AS part_id,
       count(*) OVER (PARTITION BY coalesce(district, -1)) AS part_size
FROM linked LEFT JOIN junctions ON junction_id = from_id
"""

LAYOUT_BY_GRID_HASH = f"""
WITH {LINKED_CTE} SELECT segment_id, from_id, to_id, {GRID_PART} AS part_id FROM linked
"""

PLACED_EDGES = f"""
SELECT segment_id, from_id, to_id, unnest(['district', 'grid', 'origin', 'whole']) AS layout,
       unnest([part_id, {GRID_PART}, ({vertex_hash("from_id")} % 8)::INT, 0]) AS part_id
FROM ({LAYOUT_BY_CLUSTER})
"""

LAYOUT_REPORT = f"""
WITH placed AS (FROM ({PLACED_EDGES}) WHERE layout <> 'whole'),
sizes AS (SELECT layout, part_id, count(*) AS n FROM placed GROUP BY ALL),
spans AS (
    SELECT layout, id, count(DISTINCT part_id) AS n
    FROM (SELECT layout, part_id, unnest([from_id, to_id]) AS id FROM placed) GROUP BY ALL)
FROM (SELECT layout, count(*)::INT AS n_parts, max(n) / avg(n) AS balance FROM sizes GROUP BY ALL)
JOIN (SELECT layout, count(*) FILTER (n > 1) AS n_cut_vertices, avg(n) AS replication
      FROM spans GROUP BY ALL) USING (layout)
"""

LAYOUT_SHARED_VERTICES = f"""
WITH placed AS (FROM ({PLACED_EDGES}) WHERE layout IN ('district', 'grid'))
SELECT a.layout, a.part_id AS from_part, b.part_id AS to_part,
       count(DISTINCT a.to_id) AS n_junctions
FROM placed a JOIN placed b ON a.layout = b.layout AND a.to_id = b.from_id
WHERE a.part_id <> b.part_id GROUP BY ALL
"""

ROUTE_LAYOUT_CROSSINGS = f"""
WITH {VISITS_CTE},
placed AS (
    SELECT trip_id, position, unnest(['district', 'grid']) AS layout,
           unnest([coalesce(district, -1), {GRID_PART}]) AS part
    FROM visits LEFT JOIN junctions ON junction_id = from_id),
changes AS (
    SELECT *, position > 2
              AND part <> lag(part) OVER (PARTITION BY layout, trip_id ORDER BY position) AS crosses
    FROM placed),
per_trip AS (
    SELECT layout, trip_id, count(*) FILTER (crosses) AS n_crossings, count(*) - 1 AS n_steps
    FROM changes GROUP BY ALL)
SELECT layout, n_crossings, count(*) AS n_trips, sum(n_steps)::BIGINT AS n_steps
FROM per_trip GROUP BY ALL
"""
