"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""

from collections.abc import Sequence

from wattpath.sources.tables import ENDPOINT_ID_COLUMNS, SEGMENT_COLUMNS

LINKED_CTE = (
    "linked AS (FROM road_segments WHERE from_id IS NOT NULL AND to_id IS NOT NULL)"
)

COSTED_CTE = """costed AS (
    SELECT *, greatest(mean_consumption, 0) AS weight FROM road_segments
    WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND isfinite(mean_consumption))"""

TRUE_COSTS_CTE = f"""{COSTED_CTE}, truly_costed AS (
    SELECT costed.*, if(isfinite(true_cost), true_cost, mean_consumption) AS true_cost
    FROM costed LEFT JOIN true_costs USING (segment_id))"""

CLEAN_OBSERVATIONS_CTE = """usable AS (
    SELECT DISTINCT * REPLACE (greatest(observed_cost, 0) AS observed_cost)
    FROM observations WHERE isfinite(observed_cost))"""

TOTALS_CTE = f"""{CLEAN_OBSERVATIONS_CTE}, totals AS (
    SELECT segment_id, count(*) AS n, sum(observed_cost) AS total FROM usable GROUP BY ALL)"""

VISITS_CTE = """visits AS (
    SELECT trip_id, row_number() OVER along AS position,
           lag(junction_id) OVER along AS from_id, junction_id AS to_id
    FROM (SELECT DISTINCT * FROM trip_points WHERE junction_id IS NOT NULL)
    WINDOW along AS (PARTITION BY trip_id ORDER BY point_no))"""

REQUESTS_CTE = (
    "requests AS (SELECT DISTINCT request_id, source_id, target_id FROM route_requests)"
)

IN_BBOX = "from_x > min_x AND from_x < max_x AND from_y > min_y AND from_y < max_y"
NORMALIZED_POLICY = "coalesce(nullif(lower(trim(policy, ' ')), ''), 'unknown')"
CAN_ROUTE = "isfinite(mean) AND isfinite(variance) AND variance >= 0"
CAN_LEARN = (
    f"{CAN_ROUTE} AND variance > 0 AND isfinite(noise_variance) AND noise_variance > 0"
)
POSTERIOR_MEAN = (
    "(mean * noise_variance + total * variance) / (noise_variance + n * variance)"
)
POSTERIOR_VARIANCE = "variance * noise_variance / (noise_variance + n * variance)"
PRIOR_VARIANCE = "pow(0.05 * mean_consumption, 2)"

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DIGEST = "md5('42:ts:1:' || segment_id)"
FIRST_ROUND_DRAW = f"""sqrt(-2 * ln((('0x' || {_DIGEST}[1:8])::BIGINT + 0.5e0) / 4294967296))
    * cos(2 * pi() * (('0x' || {_DIGEST}[9:16])::BIGINT + 0.5e0) / 4294967296)"""

# Valid numbers never contain commas, so quoted fields that do can be blanked before splitting.
CSV_FIELDS = """list_transform(
    string_split(regexp_replace(line, '"([^",]*)"|"[^"]*"', '\\1', 'g'), ','),
    lambda field: trim(field, ' '))"""


def vertex_hash(column: str) -> str:
    """Build SQL that hashes a vertex id as abs(id * mixing prime), with 64-bit wraparound."""
    return f"abs(((({column}::HUGEINT * 1125899906842597) + {2**63}) & {2**64 - 1}) - {2**63})"


_GRID_COLUMN = f"({vertex_hash('from_id')} % 8 // 3)"
GRID_PART = (
    f"(3 * {_GRID_COLUMN} + {vertex_hash('to_id')} % if({_GRID_COLUMN} = 2, 2, 3))::INT"
)


def typed_fields(positions: Sequence[str | int]) -> str:
    """Build SQL that parses the ten segment columns from the ``fields`` list at ``positions``."""
    columns = []
    for name, position in zip(SEGMENT_COLUMNS, positions):
        field = f"fields[{position}]"
        if name in ENDPOINT_ID_COLUMNS:
            pattern = r"[+-]?\d+"
            value = f"try_cast({field} AS BIGINT)"
        else:
            pattern = _DECIMAL_PATTERN
            value = f"try_cast({field} AS DOUBLE)"
        is_valid = (
            f"regexp_full_match({field}, '{pattern}') AND isfinite({value}::DOUBLE)"
        )
        columns.append(f"if({is_valid}, {value}, NULL) AS {name}")
    return ", ".join(columns)


def route_trees(
    name: str,
    edges: str,
    sources: str,
    weight: str = "weight",
    carry: str = "0e0",
    scenario: str = "0",
) -> str:
    """Build a recursive CTE for the shortest path from each ``source_id`` to each ``id``.

    ``scenario`` is the expression used as a join key between edges and sources.
    """
    return f"""{name}_edges AS MATERIALIZED (
    SELECT {scenario} AS scenario, segment_id, from_id, to_id, {weight} AS weight, {carry} AS carry
    FROM {edges}),
{name}(scenario, source_id, id, cost, carried, path, segment_ids)
USING KEY (scenario, source_id, id) AS (
    SELECT DISTINCT {scenario}, source_id, source_id, 0e0, 0e0, [source_id], []::BIGINT[]
    FROM {sources} WHERE source_id IS NOT NULL
    UNION ALL
    SELECT t.scenario, t.source_id, e.to_id, t.cost + e.weight, t.carried + e.carry,
           list_append(t.path, e.to_id), list_append(t.segment_ids, e.segment_id)
    FROM {name} t
    JOIN {name}_edges e ON e.scenario = t.scenario AND e.from_id = t.id
    LEFT JOIN recurring.{name} known
        ON known.scenario = t.scenario AND known.source_id = t.source_id AND known.id = e.to_id
    WHERE known.id IS NULL OR t.cost + e.weight < known.cost
    QUALIFY row_number() OVER (
        PARTITION BY t.scenario, t.source_id, e.to_id
        ORDER BY t.cost + e.weight, e.segment_id) = 1)"""
