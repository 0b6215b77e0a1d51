"""Reference SQL (DuckDB dialect) for the report jobs, over a view named
``accident_reports``.  Tests run these next to the Spark jobs and compare."""

from sevlab import presets

# Wind direction recode, the same map as presets.WIND_DIRECTION_MAP.
WIND_RECODE = """CASE Wind_Direction
    WHEN 'Calm' THEN 'CALM' WHEN 'South' THEN 'S' WHEN 'West' THEN 'W' WHEN 'North' THEN 'N'
    WHEN 'East' THEN 'E' WHEN 'Variable' THEN 'VAR' WHEN 'WSW' THEN 'SW' WHEN 'WNW' THEN 'NW'
    WHEN 'NNW' THEN 'NW' WHEN 'SSE' THEN 'SE' WHEN 'SSW' THEN 'SW' WHEN 'ESE' THEN 'SE'
    WHEN 'NNE' THEN 'NE' WHEN 'ENE' THEN 'NE' ELSE Wind_Direction END"""

_EARLY_DROP = "Number, Wind_Chill_F, Precipitation_in, Weather_Timestamp, Country, Turning_Loop"


def _mode_cte(col: str) -> str:
    return f"""mode_{col} AS (
  SELECT State, Start_Month, v AS {col} FROM (
    SELECT State, Start_Month, {col} AS v,
           row_number() OVER (PARTITION BY State, Start_Month ORDER BY count(*) DESC, {col}) AS rn
    FROM prepared WHERE State IS NOT NULL AND {col} IS NOT NULL
    GROUP BY State, Start_Month, {col}) WHERE rn = 1)"""


_MODES = ("Wind_Direction", "Weather_Condition", "Sunrise_Sunset", "Civil_Twilight",
          "Nautical_Twilight", "Astronomical_Twilight")
_MEANS = ("Temperature_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph")

# Raw reports recoded, parsed, with calendar parts and calm wind filled; the
# report number is kept as ID so per-report results can be keyed by it.
PREPARED_CTE = f"""prepared AS (
  SELECT * REPLACE (coalesce(Wind_Speed_mph, CASE WHEN Wind_Direction = 'CALM' THEN 0.0 END) AS Wind_Speed_mph)
  FROM (
    SELECT *, year(Start_Time)::INT AS Start_Year, month(Start_Time)::INT AS Start_Month,
           day(Start_Time)::INT AS Start_Day, hour(Start_Time)::INT AS Start_Hour,
           (isodow(Start_Time) - 1)::INT AS Start_Weekday
    FROM (
      SELECT * EXCLUDE ({_EARLY_DROP})
        REPLACE ({WIND_RECODE} AS Wind_Direction,
                 CAST(Start_Time AS TIMESTAMP) AS Start_Time,
                 CAST(End_Time AS TIMESTAMP) AS End_Time)
      FROM accident_reports)))"""

# Fill values per (State, Start_Month): means of readings, modes of categories.
GROUP_STATS_CTE = ",\n".join(
    [
        f"""means AS (
  SELECT State, Start_Month, count(*) AS rows, {", ".join(f"avg({c}) AS {c}" for c in _MEANS)}
  FROM prepared WHERE State IS NOT NULL GROUP BY State, Start_Month)""",
        *[_mode_cte(c) for c in _MODES],
        f"""stats AS (
  SELECT means.*, {", ".join(f"mode_{c}.{c}" for c in _MODES)}
  FROM means {" ".join(f"LEFT JOIN mode_{c} USING (State, Start_Month)" for c in _MODES)})""",
    ]
)

FILLED_CTE = f"""filled AS (
  SELECT p.* REPLACE ({", ".join(f"coalesce(p.{c}, s.{c}) AS {c}" for c in _MEANS + _MODES)})
  FROM prepared p LEFT JOIN stats s USING (State, Start_Month))"""

_CLEAN_COLUMNS = """Severity, Start_Time, End_Time, Start_Lat, Start_Lng, End_Lat, End_Lng, Distance_mi,
  Description, Street, Side, City, County, State, Zipcode, Timezone, Airport_Code, Temperature_F,
  Humidity_pct, Pressure_in, Visibility_mi, Wind_Direction, Wind_Speed_mph, Weather_Condition, Amenity,
  Bump, Crossing, Give_Way, Junction, No_Exit, Railway, Roundabout, Station, Stop, Traffic_Calming,
  Traffic_Signal, Sunrise_Sunset, Civil_Twilight, Nautical_Twilight, Astronomical_Twilight, Start_Year,
  Start_Month, Start_Day, Start_Hour, Start_Weekday"""

CLEANED_CTE = f"""{PREPARED_CTE},
{GROUP_STATS_CTE},
{FILLED_CTE},
complete AS (
  SELECT {_CLEAN_COLUMNS} FROM filled
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS(lambda c: c IN ('Start_Lat', 'Start_Lng', 'End_Lat', 'End_Lng',
        'Distance_mi', 'Temperature_F', 'Humidity_pct', 'Pressure_in', 'Visibility_mi', 'Wind_Speed_mph')))),
cleaned AS (SELECT DISTINCT * FROM complete)"""

CLEAN_REPORTS_SQL = f"WITH {CLEANED_CTE}\nSELECT * FROM cleaned"

NORMALIZE_WIND_DIRECTION_SQL = f"SELECT ID, {WIND_RECODE} AS Wind_Direction FROM accident_reports"

DROP_UNUSED_COLUMNS_SQL = f"SELECT * EXCLUDE ({_EARLY_DROP}, ID) FROM accident_reports"

CALM_WIND_SPEED_FILL_SQL = f"""SELECT ID, Wind_Direction,
  coalesce(Wind_Speed_mph, CASE WHEN Wind_Direction = 'CALM' THEN 0.0 END) AS Wind_Speed_mph
FROM (SELECT ID, {WIND_RECODE} AS Wind_Direction, Wind_Speed_mph FROM accident_reports)"""

DROP_INCOMPLETE_ROWS_SQL = f"""SELECT * EXCLUDE ({_EARLY_DROP}, ID) FROM accident_reports
WHERE COLUMNS(* EXCLUDE ({_EARLY_DROP}, ID)) IS NOT NULL
  AND NOT isnan(COLUMNS(lambda c: c IN ('Start_Lat', 'Start_Lng', 'End_Lat', 'End_Lng', 'Distance_mi',
      'Temperature_F', 'Humidity_pct', 'Pressure_in', 'Visibility_mi', 'Wind_Speed_mph')))"""

PARSE_REPORT_TIMES_SQL = """SELECT ID, CAST(Start_Time AS TIMESTAMP) AS Start_Time,
  CAST(End_Time AS TIMESTAMP) AS End_Time FROM accident_reports"""

START_CALENDAR_PARTS_SQL = """SELECT ID, year(t)::INT AS Start_Year, month(t)::INT AS Start_Month,
  day(t)::INT AS Start_Day, hour(t)::INT AS Start_Hour, (isodow(t) - 1)::INT AS Start_Weekday
FROM (SELECT ID, CAST(Start_Time AS TIMESTAMP) AS t FROM accident_reports)"""

IMPUTE_GROUP_MEAN_SQL = f"""WITH {PREPARED_CTE},
{GROUP_STATS_CTE},
{FILLED_CTE}
SELECT ID, {", ".join(_MEANS)} FROM filled"""

IMPUTE_GROUP_MODE_SQL = f"""WITH {PREPARED_CTE},
{GROUP_STATS_CTE},
{FILLED_CTE}
SELECT ID, {", ".join(_MODES)} FROM filled"""

DROP_DUPLICATE_REPORTS_SQL = f"SELECT DISTINCT * EXCLUDE ({_EARLY_DROP}, ID) FROM accident_reports"

GROUP_FILL_STATISTICS_SQL = f"""WITH {PREPARED_CTE},
{GROUP_STATS_CTE}
SELECT * FROM stats"""

ROAD_FLAGS_TO_INT_SQL = """SELECT ID, Amenity::INT AS Amenity, Bump::INT AS Bump, Crossing::INT AS Crossing,
  Give_Way::INT AS Give_Way, Junction::INT AS Junction, No_Exit::INT AS No_Exit, Railway::INT AS Railway,
  Roundabout::INT AS Roundabout, Station::INT AS Station, Stop::INT AS Stop,
  Traffic_Calming::INT AS Traffic_Calming, Traffic_Signal::INT AS Traffic_Signal
FROM accident_reports"""

SEVERITY_DURATION_SUMMARY_SQL = f"""WITH {CLEANED_CTE}
SELECT Severity, count(*) AS reports,
  round(avg(epoch_us(End_Time) - epoch_us(Start_Time)) / 60000000.0, 2) AS mean_duration_min
FROM cleaned GROUP BY Severity ORDER BY Severity"""

CLEANING_FUNNEL_SQL = f"""WITH {PREPARED_CTE},
{GROUP_STATS_CTE},
{FILLED_CTE},
complete AS (
  SELECT {_CLEAN_COLUMNS} FROM filled
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS(lambda c: c IN ('Start_Lat', 'Start_Lng', 'End_Lat', 'End_Lng',
        'Distance_mi', 'Temperature_F', 'Humidity_pct', 'Pressure_in', 'Visibility_mi', 'Wind_Speed_mph')))),
wind AS (
  SELECT State, Start_Month, Wind_Direction, count(*) AS n FROM prepared
  WHERE State IS NOT NULL AND Wind_Direction IS NOT NULL GROUP BY ALL),
tied AS (
  SELECT State, Start_Month FROM (
    SELECT *, max(n) OVER (PARTITION BY State, Start_Month) AS top FROM wind)
  WHERE n = top GROUP BY ALL HAVING count(*) >= 2)
SELECT (SELECT count(*) FROM accident_reports) AS raw_rows,
       (SELECT count(*) FROM complete) AS complete_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM complete)) AS cleaned_rows,
       (SELECT count(*) FROM stats WHERE Temperature_F IS NULL) AS empty_temperature_groups,
       (SELECT count(*) FROM tied) AS tied_wind_groups"""

# Minutes between the start and the end of each report.
REPORT_DURATIONS_SQL = """
SELECT ID, date_diff('microsecond', CAST(replace(Start_Time, 'T', ' ') AS TIMESTAMP), CAST(replace(End_Time, 'T', ' ') AS TIMESTAMP)) / 60000000.0 AS Time_Duration_min
FROM accident_reports
"""

# Streets of each state by cleaned reports.
ACCIDENT_HOTSPOTS_SQL = f"""
WITH places AS (
  SELECT State, trim(City, ' ') AS City, trim(Street, ' ') AS Street, count(*) AS reports, avg(Severity) AS mean_severity
  FROM ({CLEAN_REPORTS_SQL}) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY State ORDER BY reports DESC, mean_severity DESC, City, Street)::INT AS rank_in_state
FROM places
"""

# Severity for each value of some factors, against all cleaned reports.
SEVERITY_FACTORS_SQL = f"""
WITH cleaned AS ({CLEAN_REPORTS_SQL}),
levels AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS factor, CAST({c} AS VARCHAR) AS level, Severity FROM cleaned" for c in presets.SEVERITY_FACTORS)}
  UNION ALL
  {" UNION ALL ".join(f"SELECT '{c}', CAST(CAST({c} AS INT) AS VARCHAR), Severity FROM cleaned" for c in presets.ROAD_FLAGS)}
)
SELECT factor, level, count(*) AS reports, avg(Severity) AS mean_severity,
  avg(Severity) / (SELECT avg(Severity) FROM cleaned) AS relative_severity
FROM levels GROUP BY factor, level
"""
