"""Message schemas and the fixed feature order of every saved model."""

from pyspark.sql import types as T

# Feature order of every saved model: centres are stored in this order and
# readings are compared element by element in it.
FEATURES = ("humidity", "speed", "temperature", "vibration", "viscosity", "weight")

# Pi message fields as producers send them, and the stored snake-case names.
PI_FIELDS = ("vibration-detected", "temperature", "Carbon_monoxide-detected", "humidity")
PI_RENAMES = {
    "vibration-detected": "vibration_detected",
    "Carbon_monoxide-detected": "carbon_monoxide_detected",
}
PI_COLUMNS = ("vibration_detected", "temperature", "carbon_monoxide_detected", "humidity")

MACHINE_ID_FIELD = "Machine Id"

PLC_VALUE = T.StructType([T.StructField(f, T.DoubleType(), True) for f in FEATURES])
PLC_MESSAGE = T.StructType(
    [
        T.StructField(MACHINE_ID_FIELD, T.LongType(), True),
        T.StructField("value", PLC_VALUE, True),
    ]
)
PI_MESSAGE = T.StructType([T.StructField(f, T.DoubleType(), True) for f in PI_FIELDS])

# Historical files come from older exporters that quote numbers, so training
# reads every leaf as text and converts it leniently.
HISTORY_MESSAGE = T.StructType(
    [
        T.StructField(MACHINE_ID_FIELD, T.StringType(), True),
        T.StructField(
            "value",
            T.StructType([T.StructField(f, T.StringType(), True) for f in FEATURES]),
            True,
        ),
    ]
)

# Columns of a topic record, whether it comes from a broker or a landed table.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

RECORD_KEY = ("kafka_partition", "kafka_offset")
READING_KEY = ("kafka_partition", "kafka_offset", "msg_index")

CENTERS_TABLE = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("center", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("trained_at", T.TimestampType(), True),
    ]
)
LIMITS_TABLE = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("threshold", T.DoubleType(), True),
    ]
)
