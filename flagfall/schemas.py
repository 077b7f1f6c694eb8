"""Column lists and schemas of a trip at each stage, from message to typed record."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The topic that trip messages are published to.
TRIP_TOPIC = "driver_telemetry"

# The columns of a cleaned trip export, in file order. Messages use the same names as keys.
TRIP_COLUMNS = (
    "trip_id",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "company",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "pickup_centroid_location",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
    "dropoff_centroid_location",
)

# The producer's timestamp (a string in the payload) and the record timestamp set by the topic.
INGESTION_TIMESTAMP = "ingestion_timestamp"
RECORD_TIME = "kafka_record_timestamp"

TEXT_COLUMNS = (*TRIP_COLUMNS, INGESTION_TIMESTAMP)
PARTITION_COLUMNS = ("ingestion_year", "ingestion_month", "ingestion_day")
BRONZE_COLUMNS = (*TEXT_COLUMNS, RECORD_TIME, "ingestion_date", *PARTITION_COLUMNS)

# The partition and offset that identify a record within its topic.
POSITION_COLUMNS = ("record_partition", "record_offset")

# Prefixes of a trip's location columns.
SIDES = ("pickup", "dropoff")

# Trips shorter than this many seconds are usually meter faults or cancelled rides.
SHORT_TRIP_SECONDS = 100
# Trips longer than this many seconds indicate a meter that was left running.
MAX_TRIP_SECONDS = 6 * 3600

RECORD_SCHEMA = StructType(
    [
        StructField("record_offset", LongType()),
        StructField("record_partition", LongType()),
        StructField("topic", StringType()),
        StructField("record_key", BinaryType()),
        StructField("record_value", BinaryType()),
        StructField("record_timestamp", TimestampType()),
    ]
)

# The schema of a typed trip. Census tracts remain strings to preserve their leading zeros.
TYPED_TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("taxi_id", StringType()),
        StructField("trip_start_timestamp", StringType()),
        StructField("trip_end_timestamp", StringType()),
        StructField("trip_seconds", LongType()),
        StructField("trip_miles", DoubleType()),
        StructField("pickup_census_tract", StringType()),
        StructField("dropoff_census_tract", StringType()),
        StructField("pickup_community_area", LongType()),
        StructField("dropoff_community_area", LongType()),
        StructField("pickup_centroid_latitude", DoubleType()),
        StructField("pickup_centroid_longitude", DoubleType()),
        StructField("dropoff_centroid_latitude", DoubleType()),
        StructField("dropoff_centroid_longitude", DoubleType()),
        StructField("fare", DoubleType()),
        StructField("tips", DoubleType()),
        StructField("tolls", DoubleType()),
        StructField("extras", DoubleType()),
        StructField("trip_total", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("company", StringType()),
        StructField(INGESTION_TIMESTAMP, StringType()),
    ]
)
TYPED_COLUMNS = tuple(TYPED_TRIP_SCHEMA.names)


def text_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in column_names])
