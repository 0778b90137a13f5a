"""DuckDB SQL for the exact results of :mod:`wattpath.plans.observations`."""

from wattpath.plans.shared_sql import IN_BBOX, CLEAN_OBSERVATIONS_CTE

OBSERVATION_COVERAGE = f"""
WITH {CLEAN_OBSERVATIONS_CTE},
calendar AS (SELECT DISTINCT round_no FROM observations WHERE round_no > 0)
SELECT region_name, c.round_no, count(DISTINCT segment_id) AS n_segments,
       count(*) FILTER (u.round_no = c.round_no) AS n_obs,
       count(DISTINCT segment_id) FILTER (u.round_no = c.round_no) AS n_observed,
       count(DISTINCT segment_id) FILTER (u.round_no BETWEEN 1 AND c.round_no) AS n_observed_so_far
FROM map_regions LEFT JOIN road_segments ON {IN_BBOX}
LEFT JOIN usable u USING (segment_id) JOIN calendar c ON true
GROUP BY region_name, c.round_no
"""
