"""Layer schemas, key columns and decimal types shared by every job."""

from pyspark.sql import types as T

# Exact rate type: 19 integer and 18 fractional digits.  A difference of two
# rates is one digit wider, so it still keeps all 18 fractional digits.
RATE = T.DecimalType(37, 18)
CHANGE = T.DecimalType(38, 18)

# The snapshot path keeps nine fractional digits, like its warehouse type.
SNAP_CHANGE = T.DecimalType(38, 9)

KEY = ("fx_date", "base", "symbol")
PAIR = ("base", "symbol")

STAGING = T.StructType([
    T.StructField("fx_date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("rate", RATE),
    T.StructField("load_ts", T.TimestampType()),
])

MART = T.StructType([
    T.StructField("fx_date", T.DateType()),
    T.StructField("base", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("rate", RATE),
    T.StructField("change_1d", CHANGE),
    T.StructField("change_7d", CHANGE),
    T.StructField("load_ts", T.TimestampType()),
])

PAYLOADS = "fx_payloads"
REQUESTS = "fx_requests"
NDJSON = "fx_ndjson"
STAGING_TABLE = "fx_staging"
MART_TABLE = "fx_mart"

RATES_FILE = "fx_rates.json"

# Keyed staging of the incremental path also keeps the winning landing and its place in the load order.
STAGING_KEYED = T.StructType(
    STAGING.fields + [T.StructField("payload_id", T.LongType()), T.StructField("place", T.LongType())])

RAW_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
