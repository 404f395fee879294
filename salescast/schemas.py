"""Declared schemas and column lists of every table the library reads or writes.

Inputs are always read with these schemas; nothing is inferred, so codes such as FIPS, zip,
store and item numbers stay text with their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
}


def _struct(columns: str) -> T.StructType:
    """A struct from a flat ``"name TYPE, name TYPE"`` list, usable before any session exists."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# The 21 columns of a sales file, in file order.
SALES_FILE_DDL = (
    "invoice_id STRING, ordered_on DATE, store_no STRING, store_name STRING, "
    "store_address STRING, store_city STRING, store_zip_code STRING, county_fips_code STRING, "
    "county_name STRING, category_code STRING, category_name STRING, vendor_number STRING, "
    "vendor_name STRING, item_no STRING, im_desc STRING, pack INT, bottle_volume_ml DOUBLE, "
    "sales_bottles DOUBLE, sales_dollars DOUBLE, sales_liters DOUBLE, sales_gallons DOUBLE"
)
SALES_FILE_SCHEMA = _struct(SALES_FILE_DDL)
SALES_COLUMNS = SALES_FILE_SCHEMA.fieldNames()

# Stored sales lines also carry the file that delivered them and its arrival time.
LIQUOR_SALES_SCHEMA = _struct(SALES_FILE_DDL + ", source_file STRING, received_at TIMESTAMP")
LIQUOR_SALES_COLUMNS = LIQUOR_SALES_SCHEMA.fieldNames()

POPULATION_SCHEMA = _struct(
    "record_id STRING, fips_code STRING, state_fips_code STRING, county_fips_code STRING, "
    "city_fips_code STRING, geography_type STRING, geography_area STRING, estimate_type STRING, "
    "estimate_year INT, estimate INT, change INT, change_rate DOUBLE, estimate_as_of DATE, "
    "city_latitude DOUBLE, city_longitude DOUBLE, publication STRING, reference_file STRING, "
    "release_date STRING, is_current_annual_est BOOLEAN"
)
POPULATION_COLUMNS = POPULATION_SCHEMA.fieldNames()

WAREHOUSE_SALES_SCHEMA = _struct(
    "invoice_and_item_number STRING, date DATE, store_number STRING, store_name STRING, "
    "address STRING, city STRING, zip_code STRING, store_location STRING, county_number STRING, "
    "county STRING, category STRING, category_name STRING, vendor_number STRING, "
    "vendor_name STRING, item_number STRING, item_description STRING, pack INT, "
    "bottle_volume_ml DOUBLE, state_bottle_cost DOUBLE, state_bottle_retail DOUBLE, "
    "bottles_sold DOUBLE, sale_dollars DOUBLE, volume_sold_liters DOUBLE, "
    "volume_sold_gallons DOUBLE"
)
WAREHOUSE_SALES_COLUMNS = WAREHOUSE_SALES_SCHEMA.fieldNames()

# Warehouse column names mapped to the canonical sales names. Columns not listed here either keep
# their names (store_name, category_name, vendor_number, vendor_name, pack, bottle_volume_ml) or
# have no canonical counterpart and are dropped.
WAREHOUSE_TO_SALES = {
    "invoice_and_item_number": "invoice_id",
    "date": "ordered_on",
    "store_number": "store_no",
    "address": "store_address",
    "city": "store_city",
    "zip_code": "store_zip_code",
    "county": "county_name",
    "category": "category_code",
    "item_number": "item_no",
    "item_description": "im_desc",
    "bottles_sold": "sales_bottles",
    "sale_dollars": "sales_dollars",
    "volume_sold_liters": "sales_liters",
    "volume_sold_gallons": "sales_gallons",
}

# Raw landing lines: every file value as read text, one row per CSV line.
SALES_LANDING_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS]
    + [T.StructField("store_location", T.StringType())]
)
LANDING_FILE_COLUMNS = SALES_COLUMNS + ["store_location"]

FORECAST_REQUESTS_SCHEMA = _struct(
    "request_id BIGINT, requested_at TIMESTAMP, county STRING, forecast_date DATE, month INT, "
    "bottles DOUBLE, liters DOUBLE, transactions BIGINT, message STRING"
)

LINE_PREDICTIONS_SCHEMA = _struct(
    "scoring_id INT, invoice_id STRING, ordered_on DATE, store_no STRING, store_name STRING, "
    "category_name STRING, vendor_name STRING, im_desc STRING, pack INT, "
    "bottle_volume_ml DOUBLE, actual_sales_dollars DOUBLE, predicted_sales_dollars DOUBLE, "
    "prediction_time TIMESTAMP"
)

MODEL_FORECASTS_SCHEMA = _struct(
    "run_id BIGINT, model_type STRING, horizon INT, county STRING, ds DATE, split STRING, "
    "predicted DOUBLE"
)

FILE_LISTING_SCHEMA = _struct("path STRING, modification_time TIMESTAMP, length BIGINT")

FILE_MANIFEST_SCHEMA = _struct(
    "path STRING, modification_time TIMESTAMP, length BIGINT, loaded_at TIMESTAMP, "
    "rows_loaded BIGINT"
)

# CSV files as text: the history of a folder of sales files, and population files.
LANDING_FILES_SCHEMA = _struct("path STRING, written_at TIMESTAMP, content STRING")
POPULATION_FILES_SCHEMA = _struct("path STRING, content STRING")

TABLE_SCHEMAS = {
    "liquor_sales": LIQUOR_SALES_SCHEMA,
    "warehouse_sales": WAREHOUSE_SALES_SCHEMA,
    "population_estimates": POPULATION_SCHEMA,
    "sales_landing": SALES_LANDING_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "line_predictions": LINE_PREDICTIONS_SCHEMA,
    "model_forecasts": MODEL_FORECASTS_SCHEMA,
    "file_listing": FILE_LISTING_SCHEMA,
    "file_manifest": FILE_MANIFEST_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "population_files": POPULATION_FILES_SCHEMA,
}

# Text limits of the sales table, in characters.
SALES_TEXT_LIMITS = {
    "invoice_id": 50,
    "store_no": 50,
    "store_name": 255,
    "store_address": 255,
    "store_city": 100,
    "store_zip_code": 20,
    "county_fips_code": 20,
    "county_name": 100,
    "category_code": 50,
    "category_name": 255,
    "vendor_number": 50,
    "vendor_name": 255,
    "item_no": 50,
    "im_desc": 255,
}
SALES_REQUIRED = ["invoice_id", "ordered_on", "store_no", "store_name"]
SALES_DOUBLE_COLUMNS = [
    "bottle_volume_ml", "sales_bottles", "sales_dollars", "sales_liters", "sales_gallons"
]

# Text limits of the population table, in characters, and its required column.
POPULATION_TEXT_LIMITS = {
    "record_id": 50,
    "fips_code": 20,
    "state_fips_code": 20,
    "county_fips_code": 20,
    "city_fips_code": 20,
    "geography_type": 50,
    "geography_area": 255,
    "estimate_type": 100,
    "publication": 255,
    "reference_file": 255,
    "release_date": 100,
}
POPULATION_REQUIRED = ["record_id"]

# Daily county series and the features built on it.
DAILY_SERIES_COLUMNS = ["ds", "county", "y", "bottles", "liters", "transactions"]
CALENDAR_COLUMNS = [
    "year", "month", "day", "dayofweek", "dayofyear", "weekofyear",
    "is_weekend", "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end",
]
LAGS = (1, 7, 14, 30)
ROLLING_WINDOWS = (7, 14, 30)
LAG_COLUMNS = [f"y_lag_{k}" for k in LAGS]
ROLLING_COLUMNS = [
    c for n in ROLLING_WINDOWS for c in (f"y_rolling_mean_{n}", f"y_rolling_std_{n}")
]
HISTORY_COLUMNS = LAG_COLUMNS + ROLLING_COLUMNS
FEATURE_COLUMNS = CALENDAR_COLUMNS + HISTORY_COLUMNS
SUPERVISED_COLUMNS = DAILY_SERIES_COLUMNS + FEATURE_COLUMNS + ["target_y"]
SAME_DAY_COLUMNS = DAILY_SERIES_COLUMNS + FEATURE_COLUMNS

DEFAULT_HORIZON = 30
