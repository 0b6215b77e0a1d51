"""Reference SQL (DuckDB dialect) for the model jobs whose result is fixed, over ``tuning_grids``."""

# Candidate k of a model takes, for each parameter (names ascending), the value
# at position (k // stride) % n, where stride is the product of the list sizes
# of the parameters after it: the last parameter varies fastest.
GRID_CANDIDATES_SQL = """WITH g AS (SELECT DISTINCT model_name, param_name, value, value_order FROM tuning_grids),
sizes AS (SELECT model_name, param_name, count(*) AS n FROM g GROUP BY ALL),
strides AS (
  SELECT model_name, param_name, n,
    coalesce(product(n) OVER (PARTITION BY model_name ORDER BY param_name
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)::BIGINT AS stride,
    product(n) OVER (PARTITION BY model_name)::BIGINT AS total
  FROM sizes),
nums AS (SELECT DISTINCT model_name, unnest(range(total)) AS candidate_no FROM strides)
SELECT nums.model_name, nums.candidate_no::INT AS candidate_no, s.param_name, g.value
FROM nums JOIN strides s ON s.model_name = nums.model_name
JOIN g ON g.model_name = s.model_name AND g.param_name = s.param_name
  AND g.value_order = (nums.candidate_no // s.stride) % s.n"""
