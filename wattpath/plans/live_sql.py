"""DuckDB SQL for the final results of :mod:`wattpath.plans.live`, computed in one batch."""

from wattpath.plans.shared_sql import (
    CAN_LEARN,
    POSTERIOR_MEAN,
    POSTERIOR_VARIANCE,
    NORMALIZED_POLICY,
    REQUESTS_CTE,
    TOTALS_CTE,
    CLEAN_OBSERVATIONS_CTE,
    route_trees,
)
from wattpath.plans.trips_sql import ROUTE_REGRET

STREAM_BELIEFS = f"""
WITH {TOTALS_CTE}
SELECT segment_id, {POSTERIOR_MEAN} AS mean, {POSTERIOR_VARIANCE} AS variance, n_obs + n AS n_obs
FROM stored_beliefs JOIN totals USING (segment_id) WHERE {CAN_LEARN}
"""

STREAM_OBSERVATION_INGEST = """
WITH judged AS (
    SELECT DISTINCT o.*,
           CASE WHEN s.segment_id IS NULL THEN 'unknown_segment'
                WHEN coalesce(round_no, 0) < 1 THEN 'bad_round'
                WHEN isfinite(observed_cost) THEN 'accepted' ELSE 'bad_cost' END AS status
    FROM observations o LEFT JOIN road_segments s ON s.segment_id = o.segment_id)
SELECT obs_id, segment_id, round_no,
       if(status = 'accepted', greatest(0, observed_cost), NULL) AS cost, status
FROM judged
"""

STREAM_HOURLY_COSTS = f"""
WITH {CLEAN_OBSERVATIONS_CTE}
SELECT date_trunc('hour', ts) AS hour_start, coalesce(district, -1) AS district, count(*) AS n_obs,
       sum(observed_cost) AS observed_total, sum(greatest(0, mean_consumption)) AS assumed_total,
       count(*) FILTER (date_trunc('hour', received_at) > date_trunc('hour', ts)) AS n_late
FROM usable JOIN road_segments USING (segment_id) LEFT JOIN junctions ON junction_id = from_id
WHERE ts IS NOT NULL AND isfinite(mean_consumption) GROUP BY ALL
"""

STREAM_COST_DRIFT = f"""
WITH {CLEAN_OBSERVATIONS_CTE}
SELECT segment_id, round_no, count(*) AS n_obs, avg(observed_cost) AS observed_mean,
       (observed_mean - mean) / sqrt(variance + noise_variance / count(*)) AS score
FROM usable JOIN stored_beliefs USING (segment_id) WHERE round_no >= 1 AND {CAN_LEARN}
GROUP BY segment_id, round_no, mean, variance, noise_variance HAVING abs(score) > 3
"""

STREAM_TRIP_COSTS = f"""
WITH {CLEAN_OBSERVATIONS_CTE}
SELECT trip_id, {NORMALIZED_POLICY} AS policy, count(obs_id) AS n_obs, sum(observed_cost) AS observed_total,
       max(ts) AS last_ts
FROM trips LEFT JOIN usable USING (trip_id) GROUP BY ALL
"""

STREAM_POLICY_REGRET = f"""
SELECT {NORMALIZED_POLICY} AS policy, count(*) AS n_trips, count(regret) AS n_scored,
       sum(regret) AS total_regret, max(regret) AS max_regret
FROM trips JOIN ({ROUTE_REGRET}) USING (trip_id) GROUP BY ALL
"""

STREAM_ROUTE_ANSWERS = f"""
WITH RECURSIVE {REQUESTS_CTE},
believed AS (FROM stored_beliefs WHERE isfinite(mean)),
{route_trees("tree", "believed", "requests", weight="greatest(0, mean)")}
SELECT request_id, id IS NOT NULL AS reachable, path, cost AS expected_cost
FROM requests LEFT JOIN tree ON tree.source_id = requests.source_id AND id = target_id
"""
