"""The trip data model: column names, business key and the target's declared types.

The target table declares every trip column with a database type; a raw monthly batch
carries the types of the delivered Parquet files.  Conforming a batch to the target
(see ``keyfold.functions.conform``) casts one into the other.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 trip columns of a delivered batch and of the target, in declared order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# Business key of a trip.  Nothing enforces it: a key can hold several rows.
KEY_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
]

# Columns declared as whole numbers of up to ten digits.
INTEGER_COLUMNS = ["VendorID", "passenger_count", "PULocationID", "DOLocationID", "payment_type"]

# Wall-clock columns: no time zone is attached to them.
TIMESTAMP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]

# The ten money columns, in declared order.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# Columns declared as ten digits with two decimals.
DECIMAL_COLUMNS = ["trip_distance", "RatecodeID", *MONEY_COLUMNS]

STRING_COLUMNS = ["store_and_fwd_flag"]

DECIMAL_TYPE = T.DecimalType(10, 2)

LOAD_STAMP_COLUMN = "CREATE_TS"
KEY_HASH_COLUMN = "key_hash"


def declared_type(column: str) -> T.DataType:
    """The target's declared Spark type of one trip column."""
    if column in INTEGER_COLUMNS:
        return T.LongType()
    if column in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if column in DECIMAL_COLUMNS:
        return DECIMAL_TYPE
    if column in STRING_COLUMNS:
        return T.StringType()
    raise KeyError(column)


# The 20 trip columns in declared types.
TRIP_SCHEMA = T.StructType([T.StructField(c, declared_type(c), True) for c in TRIP_COLUMNS])

# The current-state target: trip columns plus the load stamp, an instant.
TARGET_SCHEMA = T.StructType(
    [*TRIP_SCHEMA.fields, T.StructField(LOAD_STAMP_COLUMN, T.TimestampType(), True)]
)

# The database target additionally stores the 32-bit key fingerprint.
DATABASE_SCHEMA = T.StructType(
    [
        *TRIP_SCHEMA.fields,
        T.StructField(KEY_HASH_COLUMN, T.IntegerType(), True),
        T.StructField(LOAD_STAMP_COLUMN, T.TimestampType(), True),
    ]
)

# Types of a delivered monthly Parquet batch, with its delivery bookkeeping columns.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in MONEY_COLUMNS],
        T.StructField("batch_month", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Database DDL of the target table, column by column, as declared for the trip table.
DATABASE_COLUMN_TYPES = {
    **{c: "NUMBER(10)" for c in INTEGER_COLUMNS},
    **{c: "TIMESTAMP" for c in TIMESTAMP_COLUMNS},
    **{c: "NUMBER(10,2)" for c in DECIMAL_COLUMNS},
    "store_and_fwd_flag": "CHAR(1)",
    KEY_HASH_COLUMN: "VARCHAR2(256)",
    LOAD_STAMP_COLUMN: "TIMESTAMP",
}
