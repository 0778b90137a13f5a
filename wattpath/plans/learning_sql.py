"""DuckDB SQL for the results of :mod:`wattpath.plans.learning` that need no feedback loop."""

from wattpath.plans.beliefs_sql import UPDATE_BELIEFS
from wattpath.plans.shared_sql import (
    CAN_ROUTE,
    FIRST_ROUND_DRAW,
    REQUESTS_CTE,
    route_trees,
)

_POLICIES = "unnest(['ucb', 'thompson']) AS policy"

RECOMMEND_ROUTES = f"""
WITH RECURSIVE {REQUESTS_CTE},
asked AS (SELECT *, {_POLICIES} FROM requests),
drawn AS (
    SELECT *, {_POLICIES}, unnest([sqrt(2 * ln(2704 / sqrt(2 * pi()))), {FIRST_ROUND_DRAW}]) AS z
    FROM stored_beliefs WHERE {CAN_ROUTE}),
{route_trees("tree", "drawn", "asked", "greatest(0, mean - z * sqrt(variance))", "mean", "policy")}
SELECT policy, request_id, segment_ids, cost AS planned_cost, carried AS expected_cost
FROM asked
LEFT JOIN tree ON scenario = policy AND tree.source_id = asked.source_id AND id = target_id
"""

ROUTES_AFTER_LEARNING = f"""
WITH RECURSIVE {REQUESTS_CTE},
priced AS (
    SELECT segment_id, from_id, to_id, greatest(0, s.mean) AS was, greatest(0, u.mean) AS now
    FROM stored_beliefs s JOIN ({UPDATE_BELIEFS}) u USING (segment_id) WHERE isfinite(s.mean)),
{route_trees("earlier", "priced", "requests", weight="was", carry="now")},
{route_trees("later", "priced", "requests", weight="now")}
SELECT DISTINCT source_id, target_id, earlier.cost AS old_cost,
       earlier.carried AS old_route_cost_now, later.cost AS new_cost,
       earlier.carried - later.cost > 1e-6 AS replan
FROM earlier JOIN later USING (source_id, id) JOIN requests USING (source_id)
WHERE id = target_id AND source_id <> target_id
"""
