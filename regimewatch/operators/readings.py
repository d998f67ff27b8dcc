"""From topic records to scorable readings, and what cannot be scored.

A reading is valid when all six measurements are present and finite.  Valid
readings feed every model; the rest go to quarantine with a reason.  Each
record is counted once: consumer replays repeat a record under the same
partition and offset, so decoded rows are de-duplicated on
(kafka_partition, kafka_offset, msg_index).  The de-duplication happens after
decoding and filtering, so normally only the narrow decoded columns are
shuffled, not the raw payload text.  When the input was spread by record key
before decoding (see ``sources.tables.spread_records``), that partitioning
already groups copies together and the de-duplication adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimewatch.functions.columns import all_finite, invalid_reason
from regimewatch.functions.schemas import FEATURES, READING_KEY
from regimewatch.operators.decode import drop_replays, history_scan, plc_decode, plc_flatten


def plc_rows(records: DataFrame) -> DataFrame:
    """Every decoded PLC message, flat, before de-duplication."""
    return plc_flatten(plc_decode(records))


def plc_readings(records: DataFrame) -> DataFrame:
    """Every decoded PLC message, flat, each record once."""
    return drop_replays(plc_rows(records), READING_KEY)


def valid_readings(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Readings whose six measurements are all present and finite."""
    valid = plc_rows(records).where(all_finite())
    return drop_replays(valid, READING_KEY) if dedupe else valid


def feature_extract(records: DataFrame) -> DataFrame:
    """Valid readings as double features without the machine id."""
    return valid_readings(records).select(*READING_KEY, "kafka_ts", *FEATURES)


def feature_vector(readings: DataFrame) -> DataFrame:
    """The six measurements packed into one array in model order."""
    return readings.select(*READING_KEY, F.array(*FEATURES).alias("features"))


def quarantine(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Readings that cannot be scored, with their raw payload and a reason."""
    rows = plc_flatten(plc_decode(records, keep_payload=True), extra=("payload",))
    bad = rows.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    bad = bad.select(*READING_KEY, "kafka_ts", "machine_id", "payload", "reason")
    return drop_replays(bad, READING_KEY) if dedupe else bad


def history_features(files: DataFrame) -> DataFrame:
    """Training readings: every historical message with six finite values.

    Copied files keep their own rows, so a repeated reading counts each time.
    """
    return history_scan(files).where(all_finite())
