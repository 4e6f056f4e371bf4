"""Schemas and constants shared by every job."""

from pyspark.sql import types as T

# The four fields of a play event, in wire order.
EVENT_FIELDS = ("user_id", "track_id", "genre", "timestamp")

# A play event as decoded from JSON: four nullable strings.
PLAY_EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in EVENT_FIELDS])

# One message of the play topic, as a topic archive or the Kafka source exposes it.
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), False),
        T.StructField("msg_offset", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("broker_ts", T.TimestampType(), False),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One row of the results log: the partial count of a genre in a window within one batch.
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.StringType(), True),
        T.StructField("window_end", T.StringType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)
COUNTS_COLUMNS = tuple(f.name for f in COUNTS_SCHEMA.fields)

# Genres the synthetic producer draws from, uniformly, in this order.
GENRES = ("pop", "rock", "jazz", "classical", "electronic", "hip-hop", "country", "blues")

# Defaults of the counting job: one-minute tumbling windows, batches of ten messages,
# and a time-based flush sixty seconds after the last one.
DEFAULT_WINDOW = "1 minute"
DEFAULT_BATCH_SIZE = 10
DEFAULT_FLUSH_SECONDS = 60

# Text form of window bounds in the results log.
WINDOW_BOUND_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Default topic name.
DEFAULT_TOPIC = "music-plays"
