"""DuckDB SQL for the results of :mod:`wattpath.plans.beliefs`."""

from wattpath.plans.shared_sql import (
    CAN_LEARN,
    CAN_ROUTE,
    COSTED_CTE,
    FIRST_ROUND_DRAW,
    POSTERIOR_MEAN,
    POSTERIOR_VARIANCE,
    PRIOR_VARIANCE,
    TOTALS_CTE,
    CLEAN_OBSERVATIONS_CTE,
)

_SHOULD_UPDATE = f"n > 0 AND {CAN_LEARN}"
_UPDATED_COLUMNS = f"""if({_SHOULD_UPDATE}, {POSTERIOR_MEAN}, mean) AS mean,
       if({_SHOULD_UPDATE}, {POSTERIOR_VARIANCE}, variance) AS variance,
       noise_variance, n_obs + if({_SHOULD_UPDATE}, n, 0) AS n_obs"""

INIT_BELIEFS = f"""
WITH {COSTED_CTE}
SELECT segment_id, from_id, to_id, mean_consumption AS mean, {PRIOR_VARIANCE} AS variance,
       {PRIOR_VARIANCE} AS noise_variance, 0::BIGINT AS n_obs
FROM costed
"""

THOMPSON_WEIGHTS = f"""
SELECT segment_id, {FIRST_ROUND_DRAW} AS z, greatest(0, mean - z * sqrt(variance)) AS weight
FROM stored_beliefs WHERE {CAN_ROUTE}
"""

UCB_WEIGHTS = f"""
SELECT segment_id, round_no, sqrt(2 * ln(2704 * pow(round_no, 2) / sqrt(2 * pi()))) AS beta,
       greatest(0, mean - beta * sqrt(variance)) AS weight
FROM stored_beliefs, (VALUES (1), (2), (1501)) shown(round_no) WHERE {CAN_ROUTE}
"""

UPDATE_BELIEFS = f"""
WITH {TOTALS_CTE} SELECT segment_id, {_UPDATED_COLUMNS} FROM stored_beliefs LEFT JOIN totals USING (segment_id)
"""

BELIEF_HISTORY = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
running AS (
    SELECT segment_id, round_no, count(*) AS n_round, (sum(count(*)) OVER so_far)::BIGINT AS n,
           sum(sum(observed_cost)) OVER so_far AS total
    FROM usable WHERE round_no >= 1 GROUP BY segment_id, round_no
    WINDOW so_far AS (PARTITION BY segment_id ORDER BY round_no))
SELECT segment_id, round_no, n_round, n_obs + n AS n_obs, {POSTERIOR_MEAN} AS mean,
       {POSTERIOR_VARIANCE} AS variance
FROM stored_beliefs JOIN running USING (segment_id) WHERE {CAN_LEARN}
"""

BELIEF_TABLE_UPSERT = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
totals AS (
    SELECT segment_id, count(*) AS n, sum(observed_cost) AS total
    FROM usable WHERE round_no >= 1 GROUP BY ALL),
beliefs AS (
    SELECT *, false AS is_new FROM stored_beliefs
    UNION ALL
    SELECT *, true FROM ({INIT_BELIEFS})
    SEMI JOIN totals USING (segment_id) ANTI JOIN stored_beliefs USING (segment_id))
SELECT segment_id, from_id, to_id, {_UPDATED_COLUMNS},
       CASE WHEN is_new THEN 'inserted' WHEN {_SHOULD_UPDATE} THEN 'updated' ELSE 'unchanged' END AS change
FROM beliefs LEFT JOIN totals USING (segment_id)
"""

RECONCILE_BELIEFS = f"""
WITH priors AS ({INIT_BELIEFS}),
kept AS (
    FROM stored_beliefs SEMI JOIN priors USING (segment_id, from_id, to_id)
    WHERE {CAN_ROUTE} AND isfinite(noise_variance) AND noise_variance >= 0)
SELECT *, 'kept' AS status FROM kept
UNION ALL
SELECT *, if(segment_id IN (SELECT segment_id FROM stored_beliefs), 'reset', 'new')
FROM priors ANTI JOIN kept USING (segment_id)
"""

BELIEF_ERROR_BY_ROUND = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
calendar AS (SELECT 0 AS round_no UNION SELECT round_no FROM observations WHERE round_no > 0),
learned AS (
    SELECT c.round_no, segment_id, count(*) AS n, sum(observed_cost) AS total
    FROM calendar c JOIN usable u ON u.round_no BETWEEN 1 AND c.round_no GROUP BY ALL),
errors AS (
    SELECT round_no, abs(coalesce({POSTERIOR_MEAN}, mean) - true_cost) AS error,
           coalesce({POSTERIOR_VARIANCE}, variance) AS new_variance
    FROM stored_beliefs JOIN true_costs USING (segment_id) JOIN calendar ON true
    LEFT JOIN learned USING (round_no, segment_id)
    WHERE {CAN_LEARN} AND isfinite(true_cost))
SELECT round_no, count(error) AS n_edges, avg(error) AS mean_abs_error,
       sqrt(avg(error * error)) AS rms_error,
       count(*) FILTER (error <= 1.96 * sqrt(new_variance)) AS n_covered
FROM calendar LEFT JOIN errors USING (round_no) GROUP BY round_no
"""

SURPRISING_OBSERVATIONS = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
running AS (
    SELECT *, count(*) OVER earlier AS n, coalesce(sum(observed_cost) OVER earlier, 0) AS total
    FROM usable JOIN stored_beliefs USING (segment_id) WHERE ts IS NOT NULL AND {CAN_LEARN}
    WINDOW earlier AS (
        PARTITION BY segment_id ORDER BY ts, obs_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT obs_id, segment_id, n AS n_before, {POSTERIOR_MEAN} AS predicted,
       (observed_cost - predicted) / sqrt({POSTERIOR_VARIANCE} + noise_variance) AS score
FROM running WHERE abs(score) > 3
"""

FIT_NOISE_SCALE = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
spreads AS (
    SELECT from_id, count(*) AS n, stddev_samp(observed_cost) / mean_consumption AS spread
    FROM usable JOIN road_segments USING (segment_id)
    WHERE isfinite(mean_consumption) AND mean_consumption > 0
    GROUP BY segment_id, from_id, mean_consumption HAVING n >= 2)
SELECT coalesce(district, -1) AS district, count(*) AS n_segments, sum(n)::BIGINT AS n_obs,
       median(spread) AS noise_scale
FROM spreads LEFT JOIN junctions ON junction_id = from_id GROUP BY ALL
"""
