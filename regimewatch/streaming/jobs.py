"""Streaming jobs over the PLC and Raspberry Pi topics.

Each job is a ``writeStream`` with a processing-time trigger (2 seconds, as
the service has always run), a checkpoint, and a ``foreachBatch`` writer.
A micro-batch is decoded once and kept for all of its writes; an empty batch
writes nothing.
Writers go to ``KeyedTable`` sinks under the batch's number, so a batch
replayed after a failure replaces its rows, and a record that the consumer
delivers twice counts once.  Every
output folder belongs to exactly one checkpoint folder.

The PLC scoring stream loads its model once at start-up and keeps it for the
run; an unknown or inconsistent model fails the job before the first batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regimewatch.functions.columns import all_finite, invalid_reason
from regimewatch.functions.schemas import FEATURES, READING_KEY, RECORD_KEY
from regimewatch.operators import decode, scoring
from regimewatch.operators.catalog import DEFAULT_FACTOR, Model
from regimewatch.operators.sinks import KeyedTable, reading_table
from regimewatch.sources.tables import spread_records

TRIGGER = "2 seconds"

# Flagged rows of a micro-batch that a preview is given at most.
PREVIEW_ROWS = 20

# Event-time lateness the windowed counts accept: records arrive up to three
# days behind the newest one, and windows stay open a day longer than that.
WATERMARK_DELAY = "4 days"
WINDOW = "10 minutes"


@dataclass(frozen=True)
class PlcOutputs:
    """Where the PLC scoring stream stores readings, quarantine and alerts.

    Each is a ``KeyedTable`` or any table with the same ``insert`` method,
    such as an ``ExternalTable``.
    """

    readings: KeyedTable
    quarantine: KeyedTable
    alerts: KeyedTable

    @staticmethod
    def under(folder: str) -> "PlcOutputs":
        return PlcOutputs(reading_table(f"{folder}/plc_readings"),
                          reading_table(f"{folder}/plc_quarantine"),
                          reading_table(f"{folder}/plc_alerts"))


def _start(df: DataFrame, fn, checkpoint: str, name: str, trigger: str = TRIGGER,
           output_mode: str = "append") -> StreamingQuery:
    # Names are unique per start, so several runs can share one session.
    unique = f"{name}_{uuid.uuid4().hex[:8]}"
    return (df.writeStream.queryName(unique).foreachBatch(fn).outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())


# ----------------------------------------------------------------- batch steps

def plc_batch_rows(batch: DataFrame) -> DataFrame:
    """Decode a batch of PLC records into flat readings; invalid ones have their payload and a reason."""
    flat = decode.plc_flatten(decode.plc_decode(batch, keep_payload=True), extra=("payload",)).withColumn("reason", invalid_reason())
    return flat.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def store_plc_batch(rows: DataFrame, model: Model | None, out: PlcOutputs, batch: int, factor: float = DEFAULT_FACTOR,
                    between_writes: Callable[[str], None] | None = None, limit_rule: str = "own",
                    preview: Callable[[list[Row]], None] | None = None) -> None:
    """Store every reading, quarantine the invalid ones, store the alerts.

    ``rows`` holds one row per (kafka_partition, kafka_offset, msg_index).
    """
    if rows.isEmpty():
        return
    out.readings.insert(rows.select(*READING_KEY, "kafka_ts", "machine_id", *FEATURES), batch, unique=True)
    if between_writes:
        between_writes("readings")
    if model is None:
        return
    out.quarantine.insert(rows.where(F.col("reason").isNotNull()).select(
        *READING_KEY, "kafka_ts", "machine_id", "payload", "reason"), batch, unique=True)
    if between_writes:
        between_writes("quarantine")
    valid = rows.where(F.col("reason").isNull())
    if limit_rule == "both":
        alerts = scoring.either_rule_alerts(valid, model, factor)
    else:
        alerts = scoring.anomaly_filter(scoring.anomaly_score(valid, model, factor, limit_rule))
    if preview:
        preview(alerts.take(PREVIEW_ROWS))
    out.alerts.insert(scoring.with_model(alerts, model), batch, unique=True)
    if between_writes:
        between_writes("alerts")


# ----------------------------------------------------------------- PLC streams

def start_plc_scoring(records: DataFrame, model: Model | None, out: PlcOutputs, checkpoint: str,
                      trigger: str = TRIGGER, factor: float = DEFAULT_FACTOR, limit_rule: str = "own",
                      between_writes: Callable[[str], None] | None = None,
                      preview: Callable[[list[Row]], None] | None = None) -> StreamingQuery:
    """Store, quarantine and score PLC records; ``model=None`` only stores readings.

    ``limit_rule`` names the limit a reading is held against: its own
    cluster's ("own") or cluster 0's ("cluster0"); "both" stores what either
    flags, with both verdicts, to compare the rules before switching.
    ``between_writes`` is called with the name of each table just written,
    for progress reporting, ``preview`` with a few flagged rows of each batch.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        # Decoded once and kept for the three writes; an empty batch
        # writes nothing.  A batch from few source splits is spread
        # by record key first, which the de-duplication then reuses.
        rows = decode.drop_replays(plc_batch_rows(spread_records(batch)), READING_KEY)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store_plc_batch(rows, model, out, batch_id, factor, between_writes, limit_rule, preview)
        finally:
            rows.unpersist()

    return _start(records, each, checkpoint, "plc_scoring" if model else "plc_ingest", trigger)


def start_pi_ingest(records: DataFrame, table: KeyedTable, checkpoint: str,
                    trigger: str = TRIGGER) -> StreamingQuery:
    """Rename and store every decoded Pi reading."""
    def each(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.insert(decode.pi_normalize(decode.pi_decode(spread_records(batch))), batch_id)

    return _start(records, each, checkpoint, "pi_ingest", trigger)


def batch_count_table(path: str) -> KeyedTable:
    """Per-batch record counts."""
    return KeyedTable(path, ("batch_id",))


def start_batch_counts(records: DataFrame, table: KeyedTable, checkpoint: str,
                       trigger: str = TRIGGER) -> StreamingQuery:
    """Record the number of records of every non-empty micro-batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        # The count is written by the job that counts; the batch is read once and not kept.
        counted = batch.agg(F.count(F.lit(1)).alias("messages")).where("messages > 0")
        table.insert(counted.select(F.lit(batch_id).cast("long").alias("batch_id"), "messages"), batch_id, unique=True)

    return _start(records, each, checkpoint, "batch_counts", trigger)


def start_payloads(records: DataFrame, table: KeyedTable, checkpoint: str,
                   trigger: str = TRIGGER) -> StreamingQuery:
    """Store each record's payload text once, without its key."""
    def each(batch: DataFrame, batch_id: int) -> None:
        table.insert(batch.select(*RECORD_KEY, "kafka_ts", "payload"), batch_id)

    return _start(records, each, checkpoint, "payloads", trigger)


def windowed_counts(records: DataFrame, model: Model, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Streaming readings and flags per machine in 10-minute event-time windows."""
    flat = decode.plc_flatten(decode.plc_decode(records)).where(all_finite() & F.col("machine_id").isNotNull())
    once = flat.withWatermark("kafka_ts", WATERMARK_DELAY).dropDuplicatesWithinWatermark(list(READING_KEY))
    scored = scoring.score(once, model, factor)
    return scored.groupBy(F.window("kafka_ts", WINDOW).alias("w"), "machine_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("is_anomaly"), 1)).alias("anomalies"),
    ).select(F.col("w.start").alias("window_start"), "machine_id", "readings", "anomalies")


def window_table(path: str) -> KeyedTable:
    """Windowed counts keyed by (window_start, machine_id)."""
    return KeyedTable(path, ("window_start", "machine_id"))


def start_windowed_counts(records: DataFrame, model: Model, table: KeyedTable, checkpoint: str,
                          trigger: str = TRIGGER) -> StreamingQuery:
    """Keep the windowed counts table current; each update replaces its window's row."""
    def each(batch: DataFrame, batch_id: int) -> None:
        table.insert(batch, batch_id, unique=True)

    return _start(windowed_counts(records, model), each, checkpoint, "windowed_counts", trigger, "update")


def latest_state(records: DataFrame, model: Model, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Streaming latest valid reading and score per machine."""
    flat = decode.plc_flatten(decode.plc_decode(records)).where(all_finite() & F.col("machine_id").isNotNull())
    scored = scoring.score(flat, model, factor)
    latest = F.max(F.struct("kafka_ts", *READING_KEY, "cluster", "distance", "is_anomaly"))
    return scored.groupBy("machine_id").agg(latest.alias("s")).select("machine_id", "s.*")


def state_table(path: str) -> KeyedTable:
    """Latest state keyed by machine_id; an older reading never replaces a newer one."""
    return KeyedTable(path, ("machine_id",), ("kafka_ts", *READING_KEY))


def start_latest_state(records: DataFrame, model: Model, table: KeyedTable, checkpoint: str,
                       trigger: str = TRIGGER) -> StreamingQuery:
    """Keep each machine's latest reading current."""
    def each(batch: DataFrame, batch_id: int) -> None:
        table.insert(batch, batch_id, unique=True)

    return _start(latest_state(records, model), each, checkpoint, "latest_state", trigger, "update")


def start_sensor_streams(spark: SparkSession, plc: DataFrame, pi: DataFrame, model: Model,
                         plc_out: PlcOutputs, pi_table: KeyedTable, checkpoint_root: str,
                         trigger: str = TRIGGER, limit_rule: str = "own") -> tuple[StreamingQuery, StreamingQuery]:
    """Start the Pi ingest and PLC scoring streams side by side, each with its own checkpoint."""
    pi_q = start_pi_ingest(pi, pi_table, f"{checkpoint_root}/pi", trigger)
    plc_q = start_plc_scoring(plc, model, plc_out, f"{checkpoint_root}/plc", trigger, limit_rule=limit_rule)
    return plc_q, pi_q


def run_sensor_streams(spark: SparkSession, *args, **kwargs) -> None:
    """Run both sensor streams until either stops, then stop the other.

    Only these two streams count: others of the session may have stopped
    before or may go on.  A stream that failed raises its error.
    """
    queries = start_sensor_streams(spark, *args, **kwargs)
    try:
        while not any(q.awaitTermination(1) for q in queries):
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
