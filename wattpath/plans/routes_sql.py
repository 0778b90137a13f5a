"""DuckDB SQL for the results of :mod:`wattpath.plans.routes`. It assumes no negative cycle."""

from wattpath.plans.shared_sql import (
    COSTED_CTE,
    IN_BBOX,
    REQUESTS_CTE,
    TRUE_COSTS_CTE,
    route_trees,
)

_DEPOTS = "(SELECT junction_id AS source_id FROM depots)"
_REGION_EDGES_CTE = f"""{COSTED_CTE}, cropped AS (
    SELECT region_name, costed.* FROM costed JOIN map_regions ON {IN_BBOX})"""
_SELECT_REVERSED_EDGES = "SELECT * REPLACE (to_id AS from_id, from_id AS to_id)"

SHORTEST_COSTS = f"""
WITH RECURSIVE {COSTED_CTE}, {route_trees("tree", "costed", _DEPOTS)}
SELECT source_id, id, cost, len(segment_ids)::INT AS hops, path[-2] AS prev_id,
       segment_ids[-1] AS prev_segment_id
FROM tree
"""

SHORTEST_ROUTE = f"""
WITH RECURSIVE {_REGION_EDGES_CTE}, {route_trees("tree", "cropped", "map_regions", scenario="region_name")}
SELECT region_name, id IS NOT NULL AS reachable, path, segment_ids,
       len(segment_ids)::INT AS hops, cost
FROM map_regions LEFT JOIN tree ON scenario = region_name AND id = target_id
"""

CARRIED_COSTS = f"""
WITH RECURSIVE {COSTED_CTE},
{route_trees("timed", "costed", _DEPOTS, carry="if(isfinite(mean_time), mean_time, NULL)")},
{route_trees("measured", "costed", _DEPOTS, carry="if(isfinite(length), length, NULL)")}
SELECT source_id, id, timed.cost, timed.carried AS carried_time, measured.carried AS carried_length
FROM timed JOIN measured USING (source_id, id)
"""

DUAL_SHORTEST_COSTS = f"""
WITH RECURSIVE {TRUE_COSTS_CTE},
{route_trees("planned", "truly_costed", _DEPOTS, carry="true_cost")},
{route_trees("best", "truly_costed", _DEPOTS, weight="true_cost")}
SELECT source_id, id, planned.cost AS planned_cost, planned.carried AS actual_cost,
       best.cost AS best_cost
FROM planned JOIN best USING (source_id, id)
"""

ROUTE_SUMMARY = f"""
WITH RECURSIVE {TRUE_COSTS_CTE}, {REQUESTS_CTE},
{route_trees("planned", "truly_costed", "requests", carry="true_cost")},
{route_trees("best", "truly_costed", "requests", weight="true_cost")}
SELECT request_id, p.id IS NOT NULL AS reachable, p.path, p.cost AS planned_cost,
       p.carried AS actual_cost, b.cost AS best_cost
FROM requests r
LEFT JOIN planned p ON p.source_id = r.source_id AND p.id = r.target_id
LEFT JOIN best b ON b.source_id = r.source_id AND b.id = r.target_id
"""

SIGNED_SHORTEST_COSTS = f"""
WITH RECURSIVE {COSTED_CTE},
{route_trees("exact", "costed", _DEPOTS, weight="mean_consumption")},
{route_trees("floored", "costed", _DEPOTS)}
SELECT source_id, id, exact.cost, floored.cost AS floored_cost
FROM exact JOIN floored USING (source_id, id)
"""

NEAREST_DEPOT = f"""
WITH RECURSIVE {COSTED_CTE}, {route_trees("tree", "costed", _DEPOTS)}
SELECT id, first(source_id ORDER BY cost, source_id) AS source_id, min(cost) AS cost
FROM (SELECT DISTINCT unnest([from_id, to_id]) AS id FROM costed) FULL JOIN tree USING (id)
GROUP BY id
"""

ROUND_TRIP_RANGE = f"""
WITH RECURSIVE {COSTED_CTE},
{route_trees("outward", "costed", _DEPOTS)},
{route_trees("back", f"({_SELECT_REVERSED_EDGES} FROM costed)", _DEPOTS)}
SELECT source_id, id, outward.cost AS out_cost, back.cost AS back_cost
FROM outward JOIN back USING (source_id, id) JOIN depots ON junction_id = source_id
WHERE isfinite(energy_budget) AND outward.cost + back.cost <= energy_budget
"""

# The second search uses only tight edges: those on some shortest path of the first search.
_TIGHT_EDGES = """(
    SELECT a.scenario, a.source_id, e.* EXCLUDE (scenario) FROM ranked e
    JOIN tree a ON a.scenario = e.scenario AND a.id = e.from_id
    JOIN tree b ON b.scenario = e.scenario AND b.id = e.to_id AND b.source_id = a.source_id
    WHERE a.cost + e.main = b.cost)"""

CHEAPEST_VERSUS_FASTEST = f"""
WITH RECURSIVE {COSTED_CTE}, {REQUESTS_CTE},
ranked AS (
    SELECT segment_id, from_id, to_id, unnest(['energy', 'time']) AS scenario,
           unnest([weight, greatest(mean_time, 0)]) AS main,
           unnest([greatest(mean_time, 0), weight]) AS other
    FROM costed WHERE isfinite(mean_time)),
starts AS (SELECT DISTINCT source_id, unnest(['energy', 'time']) AS scenario FROM requests),
{route_trees("tree", "ranked", "starts", weight="main", scenario="scenario")},
{route_trees("tied", _TIGHT_EDGES, "starts", "other", "main", scenario="scenario || source_id")}
SELECT r.source_id, r.target_id, count(*) AS n_requests, e.carried AS cheapest_energy,
       e.cost AS cheapest_time, t.cost AS fastest_energy, t.carried AS fastest_time
FROM requests r
JOIN tied e ON e.scenario = 'energy' || r.source_id AND e.id = r.target_id
JOIN tied t ON t.scenario = 'time' || r.source_id AND t.id = r.target_id
GROUP BY ALL
"""

SEGMENT_ROUTE_LOAD = f"""
WITH RECURSIVE {COSTED_CTE}, {REQUESTS_CTE}, {route_trees("tree", "costed", "requests")},
uses AS (
    SELECT target_id, unnest(segment_ids) AS segment_id
    FROM requests JOIN tree USING (source_id) WHERE id = target_id)
SELECT segment_id, count(*) AS n_requests, count(DISTINCT target_id) AS n_targets,
       sum(weight) AS total_cost
FROM uses JOIN costed USING (segment_id) GROUP BY ALL
"""

_TARGETS = "(SELECT region_name, target_id AS source_id FROM map_regions)"

NEAR_OPTIMAL_CORRIDOR = f"""
WITH RECURSIVE {_REGION_EDGES_CTE},
{route_trees("outward", "cropped", "map_regions", scenario="region_name")},
{route_trees("back", f"({_SELECT_REVERSED_EDGES} FROM cropped)", _TARGETS, scenario="region_name")}
SELECT region_name, segment_id, o.cost + weight + b.cost AS via_cost, best.cost AS best_cost
FROM cropped JOIN map_regions USING (region_name)
JOIN outward o ON o.scenario = region_name AND o.id = from_id
JOIN back b ON b.scenario = region_name AND b.id = to_id
JOIN outward best ON best.scenario = region_name AND best.id = target_id
WHERE via_cost <= 1.05e0 * best_cost
"""

_OPEN_EDGES = (
    "(FROM cropped, closures WHERE region_name = 'metro' AND segment_id <> closed_id)"
)

ROUTE_CLOSURE_DETOURS = f"""
WITH RECURSIVE {_REGION_EDGES_CTE},
metro AS (FROM map_regions WHERE region_name = 'metro'),
{route_trees("tree", "cropped", "metro", scenario="region_name")},
closures AS MATERIALIZED (
    SELECT generate_subscripts(segment_ids, 1)::INT AS position, unnest(segment_ids) AS closed_id,
           cost AS route_cost, metro.source_id, target_id
    FROM tree JOIN metro ON id = target_id),
{route_trees("detours", _OPEN_EDGES, "closures", scenario="closed_id")}
SELECT position, closed_id AS segment_id, route_cost, cost AS detour_cost
FROM closures LEFT JOIN detours ON scenario = closed_id AND id = target_id
"""
