"""Record shapes used across the package."""

from pyspark.sql import types as T

# The five fields of one trade on the trade topic.
TRADE_SCHEMA = T.StructType(
    [
        T.StructField("c", T.ArrayType(T.StringType()), True),
        T.StructField("p", T.DoubleType(), True),
        T.StructField("s", T.StringType(), True),
        T.StructField("t", T.LongType(), True),
        T.StructField("v", T.DoubleType(), True),
    ]
)

TRADE_FIELDS = ["c", "p", "s", "t", "v"]

# The same five keys, each read as an untyped JSON value, for type checks.
TRADE_VARIANT_SCHEMA = "c variant, p variant, s variant, t variant, v variant"

# Spark's Kafka record, as a topic delivers it.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Raw socket messages as landed by the feed client.
FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("frame", T.StringType(), True),
    ]
)

# The running per-symbol summary.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("s", T.StringType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        T.StructField("total_volume", T.DoubleType(), True),
        T.StructField("latest_timestamp", T.LongType(), True),
        T.StructField("clients", T.ArrayType(T.StringType()), True),
    ]
)

WIRE_ID = ["topic", "partition", "offset"]
