"""Column sets, Spark schemas and fixed values of the inspection data model.

Three layers share these names: raw landed lines (all text), cleaned lines (typed) and the
star schema (two dimensions and one fact table).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten data columns of a raw landed line, in file order.
RAW_COLUMNS = [
    "restaurant_id",
    "name",
    "borough",
    "zipcode",
    "category",
    "inspection_date",
    "score",
    "grade",
    "violation_description",
    "critical_flag",
]

# Text values that the CSV reader of the landing zone treats as missing (the whole field must
# equal one of them): the empty string plus the usual NA spellings of spreadsheet and
# dataframe tools.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("landing_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        *RAW_TEXT_SCHEMA.fields,
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("inspection_date", T.DateType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("violation_description", T.StringType()),
        T.StructField("critical_flag", T.StringType()),
    ]
)

DIM_RESTAURANT_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("inspection_id", T.LongType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("inspection_date", T.DateType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
        T.StructField("violation_description", T.StringType()),
        T.StructField("critical_flag", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# One wide row per fact, joined to both dimensions.
DENORMALIZED_COLUMNS = [
    "inspection_id",
    "restaurant_id",
    "name",
    "category",
    "location_id",
    "borough",
    "zipcode",
    "inspection_date",
    "score",
    "grade",
    "violation_description",
    "critical_flag",
]

# Declared character limits of the star schema (VARCHAR(n) columns), as (table, column, limit).
LENGTH_LIMITS = [
    ("dim_restaurant", "restaurant_id", 50),
    ("dim_restaurant", "name", 255),
    ("dim_restaurant", "category", 255),
    ("dim_location", "borough", 100),
    ("dim_location", "zipcode", 20),
    ("fact_inspection", "restaurant_id", 50),
    ("fact_inspection", "grade", 10),
    ("fact_inspection", "critical_flag", 50),
]

# Limits a cleaned line must respect before the star load accepts its batch.
CLEAN_LINE_LIMITS = {
    "restaurant_id": 50,
    "name": 255,
    "category": 255,
    "borough": 100,
    "zipcode": 20,
    "grade": 10,
    "critical_flag": 50,
}

# Columns the star schema declares NOT NULL, as (table, column).
REQUIRED_COLUMNS = [
    ("dim_restaurant", "restaurant_id"),
    ("dim_restaurant", "name"),
    ("dim_location", "location_id"),
    ("dim_location", "borough"),
    ("fact_inspection", "inspection_id"),
    ("fact_inspection", "restaurant_id"),
    ("fact_inspection", "location_id"),
    ("fact_inspection", "inspection_date"),
]

# Defaults the API mapping gives to a record key that is absent; None means null.
API_FIELD_MAP = [
    ("camis", "restaurant_id", None),
    ("dba", "name", "Unknown"),
    ("boro", "borough", "Unknown"),
    ("zipcode", "zipcode", None),
    ("cuisine_description", "category", "General"),
    ("inspection_date", "inspection_date", "2023-01-01T00:00:00.000"),
    ("score", "score", None),
    ("grade", "grade", None),
    ("violation_description", "violation_description", "None"),
    ("critical_flag", "critical_flag", "Not Applicable"),
]

API_FIELDS = [src for src, _, _ in API_FIELD_MAP]

# Text the cleaning step writes in place of missing values.
MISSING_GRADE = "N/A"
MISSING_VIOLATION = "No violation recorded"
MISSING_ZIPCODE = "00000"
UNKNOWN_CATEGORY = "Unknown"
MISSING_TEXT = "Nan"
CATEGORY_SENTINELS = ["", "Nan", "None"]

CRITICAL = "Critical"

LANDING_KEY_PREFIX = "raw/raw_restaurant_data_"
LANDING_KEY_SUFFIX = ".csv"
