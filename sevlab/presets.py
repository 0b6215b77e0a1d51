"""Column lists, value maps and default parameters for the accident-report preset.

Operators take column names as arguments; these constants are the values the
severity pipeline passes.  Keep them here, in one place, so a caller with a
different table can swap them.
"""

TARGET = "Severity"
GROUP_KEYS = ("State", "Start_Month")

# Wind direction spellings and the code each one is recoded to.  Matching is
# exact and case-sensitive; any other value passes through unchanged.
WIND_DIRECTION_MAP = {
    "Calm": "CALM",
    "South": "S",
    "West": "W",
    "North": "N",
    "East": "E",
    "Variable": "VAR",
    "WSW": "SW",
    "WNW": "NW",
    "NNW": "NW",
    "SSE": "SE",
    "SSW": "SW",
    "ESE": "SE",
    "NNE": "NE",
    "ENE": "NE",
}

# Columns removed before cleaning: mostly empty, constant, or an identifier.
EARLY_DROP = (
    "Number",
    "Wind_Chill_F",
    "Precipitation_in",
    "Weather_Timestamp",
    "Country",
    "Turning_Loop",
    "ID",
)

# Columns a cleaning run cannot do without.
REQUIRED_FOR_CLEANING = ("Wind_Direction", "Start_Time", "End_Time", "State", TARGET)

# Weather readings filled with their (State, Start_Month) mean.
MEAN_FILL = ("Temperature_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph")

# Categorical readings filled with their (State, Start_Month) most frequent value.
MODE_FILL = (
    "Wind_Direction",
    "Weather_Condition",
    "Sunrise_Sunset",
    "Civil_Twilight",
    "Nautical_Twilight",
    "Astronomical_Twilight",
)

CALENDAR_PARTS = ("Start_Year", "Start_Month", "Start_Day", "Start_Hour", "Start_Weekday")

# Columns dropped after cleaning, before training: free text, places and
# categories the model does not use.
FEATURE_DROP = (
    "Description",
    "Street",
    "County",
    "State",
    "End_Lat",
    "End_Lng",
    "Zipcode",
    "Airport_Code",
    "Weather_Condition",
    "Sunrise_Sunset",
    "City",
    "Nautical_Twilight",
    "Timezone",
    "Astronomical_Twilight",
)

# Road-feature flags turned into 0/1 integers.
ROAD_FLAGS = (
    "Amenity",
    "Bump",
    "Crossing",
    "Give_Way",
    "Junction",
    "No_Exit",
    "Railway",
    "Roundabout",
    "Station",
    "Stop",
    "Traffic_Calming",
    "Traffic_Signal",
)

# Categorical columns replaced by named 0/1 indicators (first level omitted).
ONE_HOT = ("Side", "Civil_Twilight", "Wind_Direction")

# Indicators that always exist, whether or not their level occurs.
INDICATORS = (
    "Side_N",
    "Side_R",
    "Civil_Twilight_Night",
    "Wind_Direction_E",
    "Wind_Direction_N",
    "Wind_Direction_NE",
    "Wind_Direction_NW",
    "Wind_Direction_S",
    "Wind_Direction_SE",
    "Wind_Direction_SW",
    "Wind_Direction_VAR",
    "Wind_Direction_W",
)

# Numeric report columns rescaled to [0, 1] by the min-max scaler queries.
SCALED_READINGS = (
    "Start_Lat",
    "Start_Lng",
    "Distance_mi",
    "Temperature_F",
    "Humidity_pct",
    "Pressure_in",
    "Visibility_mi",
    "Wind_Speed_mph",
)

DURATION = "Time_Duration_min"

# Text tokens read as missing in delivered CSV files, besides the empty field.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Model kinds in their tie-break order for selecting the best model.
MODEL_ORDER = ("logistic_regression", "decision_tree", "random_forest", "bagged_trees")

SEED_SAMPLE = 124
SEED_MODEL = 42
SAMPLE_SIZE = 200_000
TEST_SIZE = 0.2
CV_FOLDS = 5
FOREST_ROW_CAP = 20_000

# Columns of a raw accident report, in table order, with their Spark types.
REPORT_COLUMNS = (
    ("ID", "string"),
    ("Severity", "int"),
    ("Start_Time", "string"),
    ("End_Time", "string"),
    ("Start_Lat", "double"),
    ("Start_Lng", "double"),
    ("End_Lat", "double"),
    ("End_Lng", "double"),
    ("Distance_mi", "double"),
    ("Description", "string"),
    ("Number", "double"),
    ("Street", "string"),
    ("Side", "string"),
    ("City", "string"),
    ("County", "string"),
    ("State", "string"),
    ("Zipcode", "string"),
    ("Country", "string"),
    ("Timezone", "string"),
    ("Airport_Code", "string"),
    ("Weather_Timestamp", "string"),
    ("Temperature_F", "double"),
    ("Wind_Chill_F", "double"),
    ("Humidity_pct", "double"),
    ("Pressure_in", "double"),
    ("Visibility_mi", "double"),
    ("Wind_Direction", "string"),
    ("Wind_Speed_mph", "double"),
    ("Precipitation_in", "double"),
    ("Weather_Condition", "string"),
    ("Amenity", "boolean"),
    ("Bump", "boolean"),
    ("Crossing", "boolean"),
    ("Give_Way", "boolean"),
    ("Junction", "boolean"),
    ("No_Exit", "boolean"),
    ("Railway", "boolean"),
    ("Roundabout", "boolean"),
    ("Station", "boolean"),
    ("Stop", "boolean"),
    ("Traffic_Calming", "boolean"),
    ("Traffic_Signal", "boolean"),
    ("Turning_Loop", "boolean"),
    ("Sunrise_Sunset", "string"),
    ("Civil_Twilight", "string"),
    ("Nautical_Twilight", "string"),
    ("Astronomical_Twilight", "string"),
)

# Columns every delivered report file must have.
REQUIRED_IN_FEED = ("ID", "Severity", "Start_Time", "End_Time", "State", "Wind_Direction")

# Conditions whose effect on severity is reported, besides the road flags.
SEVERITY_FACTORS = (
    "State", "Side", "Weather_Condition", "Wind_Direction", "Civil_Twilight", "Start_Year", "Start_Month", "Start_Weekday", "Start_Hour",
)

# Categories compared between the history and new deliveries, besides the numeric readings.
DRIFT_CATEGORIES = ("State", "Side", "Weather_Condition", "Civil_Twilight", "Wind_Direction")
