"""Fixed record layout of the authentication log.

A log line carries nine comma-separated fields in this order.  The first
is an integer tick kept as text (so that string-order rules on it stay
reproducible); the other eight are the attributes the relation sweeps
combine.
"""

from pyspark.sql import types as T

# The nine log fields, in line order.
EVENT_FIELDS = (
    "time",
    "src_user",
    "dst_user",
    "src_host",
    "dst_host",
    "auth_type",
    "logon_type",
    "orientation",
    "status",
)

# The eight non-time attributes, in line order.
ATTRIBUTES = EVENT_FIELDS[1:]

EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EVENT_FIELDS])

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("time", T.LongType(), True),
        *[T.StructField(n, T.StringType(), True) for n in ATTRIBUTES],
        T.StructField("collector", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("department", T.StringType(), True),
        T.StructField("enabled", T.BooleanType(), True),
        T.StructField("tags", T.ArrayType(T.StringType(), True), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)


# Ingested lines as staged: events carry their nine fields, malformed lines their raw text.
STAGED_SCHEMA = ", ".join(f"{n} string" for n in ("line", *EVENT_FIELDS, "outcome"))
