"""DuckDB SQL for the results of :mod:`wattpath.plans.trips`."""

from wattpath.plans.shared_sql import (
    CAN_ROUTE,
    LINKED_CTE,
    NORMALIZED_POLICY,
    TRUE_COSTS_CTE,
    CLEAN_OBSERVATIONS_CTE,
    VISITS_CTE,
    route_trees,
)

_PATHS_CTE = f"""{VISITS_CTE}, paths AS (
    SELECT trip_id, list(to_id ORDER BY position) AS path FROM visits GROUP BY trip_id)"""

TAG_ROUTE_VERTICES = f"""
WITH {LINKED_CTE}, {VISITS_CTE}
SELECT id, count(trip_id) > 0 AS on_route, count(DISTINCT trip_id) AS n_trips,
       min(position)::INT AS first_position
FROM (SELECT DISTINCT unnest([from_id, to_id]) AS id FROM linked) LEFT JOIN visits ON to_id = id
GROUP BY id
"""

ROUTE_EDGES = f"""
WITH {VISITS_CTE}
SELECT a.trip_id, segment_id, bool_or(b.position = a.position + 1) AS traversed
FROM road_segments s
JOIN visits a ON a.to_id = s.from_id JOIN visits b ON b.to_id = s.to_id AND b.trip_id = a.trip_id
GROUP BY ALL
"""

ROUTE_OBSERVATIONS = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
revealed AS (
    SELECT segment_id, round_no, count(*) AS n_trips
    FROM ({ROUTE_EDGES}) JOIN trips USING (trip_id) GROUP BY ALL)
SELECT obs_id, segment_id, round_no, observed_cost, n_trips
FROM usable JOIN revealed USING (segment_id, round_no)
"""

VALIDATE_TRIP_ROUTES = f"""
WITH {_PATHS_CTE},
gaps AS (
    SELECT trip_id, count(*) AS n FROM visits ANTI JOIN road_segments USING (from_id, to_id)
    WHERE position > 1 GROUP BY trip_id)
SELECT trip_id, coalesce(len(path), 0) AS n_points, coalesce(n, 0) AS n_gaps,
       CASE WHEN trips.trip_id IS NULL THEN 'unknown_trip'
            WHEN path IS NULL THEN 'no_points'
            WHEN source_id IS DISTINCT FROM path[1] THEN 'wrong_start'
            WHEN target_id IS DISTINCT FROM path[-1] THEN 'wrong_end'
            WHEN n > 0 THEN 'broken' ELSE 'valid' END AS status
FROM (SELECT trip_id FROM trips UNION SELECT trip_id FROM trip_points)
LEFT JOIN trips USING (trip_id) LEFT JOIN paths USING (trip_id) LEFT JOIN gaps USING (trip_id)
"""

ROUTE_COST_UNCERTAINTY = f"""
WITH {VISITS_CTE},
links AS (
    FROM stored_beliefs WHERE {CAN_ROUTE}
    QUALIFY row_number() OVER (PARTITION BY from_id, to_id ORDER BY mean, segment_id) = 1),
uses AS (
    SELECT trip_id, segment_id, mean, variance, count(*) AS k
    FROM visits LEFT JOIN links USING (from_id, to_id) WHERE position > 1 GROUP BY ALL)
SELECT trip_id, sum(k)::BIGINT AS n_steps, sum(if(segment_id IS NULL, k, 0))::BIGINT AS n_unknown,
       if(n_unknown = 0, sum(k * mean), NULL) AS expected_cost,
       if(n_unknown = 0, sqrt(sum(k * k * variance)), NULL) AS cost_sd
FROM uses GROUP BY trip_id
"""

ROUTE_REGRET = f"""
WITH RECURSIVE {TRUE_COSTS_CTE}, {_PATHS_CTE},
{route_trees("best", "truly_costed", "trips", weight="true_cost")},
links AS (SELECT from_id, to_id, min(true_cost) AS cost FROM truly_costed GROUP BY ALL),
connected AS (
    SELECT trip_id, coalesce(sum(cost), 0) AS actual_cost
    FROM visits LEFT JOIN links USING (from_id, to_id)
    GROUP BY trip_id HAVING count(cost) = count(from_id)),
priced AS (
    SELECT trip_id, actual_cost, best.cost AS best_cost
    FROM trips JOIN paths USING (trip_id) JOIN connected USING (trip_id)
    JOIN best ON best.source_id = trips.source_id AND id = target_id
    WHERE paths.path[1] = trips.source_id AND paths.path[-1] = target_id)
SELECT trip_id, actual_cost IS NOT NULL AS scored, actual_cost, best_cost,
       actual_cost - best_cost AS regret
FROM trips LEFT JOIN priced USING (trip_id)
"""

REGRET_CURVE = f"""
WITH per_round AS (
    SELECT {NORMALIZED_POLICY} AS policy, round_no, count(*) AS n_trips, sum(regret) AS regret
    FROM ({ROUTE_REGRET}) JOIN trips USING (trip_id)
    WHERE scored AND round_no IS NOT NULL GROUP BY ALL)
SELECT *, sum(regret) OVER so_far AS cumulative_regret,
       sum(regret) OVER so_far / sum(n_trips) OVER so_far AS mean_regret
FROM per_round WINDOW so_far AS (PARTITION BY policy ORDER BY round_no)
"""

POLICY_EXPLORATION = f"""
WITH {_PATHS_CTE},
dated AS (SELECT trip_id, {NORMALIZED_POLICY} AS policy, round_no FROM trips WHERE round_no IS NOT NULL),
steps AS (
    SELECT *, from_id || '>' || to_id AS link,
           min(round_no) OVER (PARTITION BY policy, from_id, to_id) AS first_round
    FROM dated JOIN visits USING (trip_id))
FROM (SELECT policy, round_no, count(*) AS n_trips, count(DISTINCT path) AS n_paths
      FROM dated JOIN paths USING (trip_id) GROUP BY ALL)
JOIN (SELECT policy, round_no, count(DISTINCT link) AS n_links,
             count(DISTINCT link) FILTER (round_no = first_round) AS n_new_links
      FROM steps GROUP BY ALL) USING (policy, round_no)
"""

WRITE_ROUTE_RESULTS = f"""
WITH {_PATHS_CTE}, {CLEAN_OBSERVATIONS_CTE},
measured AS (SELECT trip_id, count(*) AS n, sum(observed_cost) AS total FROM usable GROUP BY ALL)
SELECT unnest(['parquet', 'csv']) AS format, trip_id, {NORMALIZED_POLICY} AS policy, round_no, path,
       coalesce(n, 0) AS n_obs, total AS observed_cost
FROM trips LEFT JOIN paths USING (trip_id) LEFT JOIN measured USING (trip_id)
"""
