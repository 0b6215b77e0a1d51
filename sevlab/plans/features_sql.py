"""Reference SQL (DuckDB dialect) for the feature jobs, over ``accident_reports``."""

from sevlab.plans.reports_sql import CLEANED_CTE, WIND_RECODE

CATEGORY_LEVELS_SQL = f"""WITH {CLEANED_CTE},
levels AS (
  SELECT DISTINCT 'Side' AS column_name, Side AS level FROM cleaned
  UNION SELECT DISTINCT 'Civil_Twilight', Civil_Twilight FROM cleaned
  UNION SELECT DISTINCT 'Wind_Direction', Wind_Direction FROM cleaned)
SELECT column_name, level,
  (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS level_index,
  row_number() OVER (PARTITION BY column_name ORDER BY level) = 1 AS omitted
FROM levels WHERE level IS NOT NULL"""

# Indicator columns for the levels present in the tables (first level omitted).
ONE_HOT_CATEGORIES_SQL = f"""SELECT ID,
  coalesce((Side = 'N')::INT, 0) AS Side_N, coalesce((Side = 'R')::INT, 0) AS Side_R,
  coalesce((Civil_Twilight = 'Night')::INT, 0) AS Civil_Twilight_Night,
  coalesce((Wind_Direction = 'E')::INT, 0) AS Wind_Direction_E,
  coalesce((Wind_Direction = 'N')::INT, 0) AS Wind_Direction_N,
  coalesce((Wind_Direction = 'NE')::INT, 0) AS Wind_Direction_NE,
  coalesce((Wind_Direction = 'NW')::INT, 0) AS Wind_Direction_NW,
  coalesce((Wind_Direction = 'S')::INT, 0) AS Wind_Direction_S,
  coalesce((Wind_Direction = 'SE')::INT, 0) AS Wind_Direction_SE,
  coalesce((Wind_Direction = 'SW')::INT, 0) AS Wind_Direction_SW,
  coalesce((Wind_Direction = 'VAR')::INT, 0) AS Wind_Direction_VAR,
  coalesce((Wind_Direction = 'W')::INT, 0) AS Wind_Direction_W
FROM (SELECT ID, Side, Civil_Twilight, {WIND_RECODE} AS Wind_Direction FROM accident_reports)"""

_READINGS = ("Start_Lat", "Start_Lng", "Distance_mi", "Temperature_F", "Humidity_pct", "Pressure_in",
             "Visibility_mi", "Wind_Speed_mph")


def _scaled_select(fit_filter: str, apply_filter: str) -> str:
    ranges = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _READINGS)
    cols = ", ".join(
        f"({c} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END AS {c}" for c in _READINGS
    )
    return f"""WITH ranges AS (SELECT {ranges} FROM accident_reports WHERE {fit_filter})
SELECT ID, {cols} FROM accident_reports, ranges WHERE {apply_filter}"""


MINMAX_SCALE_SQL = _scaled_select("true", "true")

APPLY_FITTED_SCALER_SQL = _scaled_select("substr(Start_Time, 1, 4) < '2020'", "NOT coalesce(substr(Start_Time, 1, 4) < '2020', false)")

LABEL_LEVELS_SQL = f"""WITH {CLEANED_CTE}
SELECT Severity, (row_number() OVER (ORDER BY Severity) - 1)::INT AS label_index, count(*) AS rows
FROM cleaned GROUP BY Severity"""
