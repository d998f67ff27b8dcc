"""Run the streaming jobs over a stored topic table and return what they stored.

Each run replays the stored topic through the real streaming job, in the
order a broker delivered it (``TopicReplay``), from a fresh folder under the
session's checkpoint root, and reads the job's output table back.  Outputs
and checkpoints of a run live in that run's own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimewatch.functions.schemas import FEATURES, PI_COLUMNS, READING_KEY, RECORD_KEY
from regimewatch.operators.sinks import KeyedTable, reading_table
from regimewatch.plans.tables import DEFAULT_MODEL, SensorTables
from regimewatch.session import work_dir
from regimewatch.streaming import jobs
from regimewatch.streaming.episodes import read_episodes, start_episode_stream
from regimewatch.streaming.silence import activity_table, read_alarms, start_activity_stream
from regimewatch.streaming.sources import TopicReplay

ALERT_COLUMNS = (*READING_KEY, "kafka_ts", "machine_id", "cluster", "distance", "threshold",
                 "is_anomaly", "model", "run_id")
DUAL_RULE_COLUMNS = (*READING_KEY, "kafka_ts", "machine_id", "cluster", "distance", "own_limit", "cluster0_limit",
                     "own_rule", "cluster0_rule", "model", "run_id")
PLC_READING_COLUMNS = (*READING_KEY, "kafka_ts", "machine_id", *FEATURES)


#: Types of the stored columns that are not measurements.
STORED_TYPES = {
    "kafka_partition": "int", "kafka_offset": "long", "msg_index": "int", "kafka_ts": "timestamp", "machine_id": "long",
    "payload": "string", "cluster": "int", "is_anomaly": "boolean", "own_rule": "boolean", "cluster0_rule": "boolean",
    "model": "string", "run_id": "string",
    "batch_id": "long", "messages": "long", "window_start": "timestamp", "readings": "long", "anomalies": "long",
}


def read_table(spark: SparkSession, table: KeyedTable, columns) -> DataFrame:
    """A stored keyed table's rows in ``columns``."""
    stored = table.read(spark)
    if stored is None:  # the stream had nothing to store
        return spark.createDataFrame([], ", ".join(f"{c} {STORED_TYPES.get(c, 'double')}" for c in columns))
    return stored.select(*columns)


def ingest_plc_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the PLC topic into its readings table; return the table."""
    folder = work_dir(spark, "ingest_plc")
    out = jobs.PlcOutputs.under(folder)
    feed = TopicReplay(SensorTables(spark, root).plc_messages(), folder)
    feed.run(jobs.start_plc_scoring(feed.stream(), None, out, f"{folder}/checkpoint"))
    return read_table(spark, out.readings, PLC_READING_COLUMNS)


def ingest_pi_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the Pi topic into the Pi readings table; return the table."""
    folder = work_dir(spark, "ingest_pi")
    table = reading_table(f"{folder}/pi_readings")
    feed = TopicReplay(SensorTables(spark, root).pi_messages(), folder)
    feed.run(jobs.start_pi_ingest(feed.stream(), table, f"{folder}/checkpoint"))
    return read_table(spark, table, (*READING_KEY, "kafka_ts", *PI_COLUMNS))


def score_plc_stream(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Stream, store and score the PLC topic with a frozen model; return the alerts table."""
    t = SensorTables(spark, root)
    m = t.model(model)
    folder = work_dir(spark, "score_plc")
    out = jobs.PlcOutputs.under(folder)
    feed = TopicReplay(t.plc_messages(), folder)
    feed.run(jobs.start_plc_scoring(feed.stream(), m, out, f"{folder}/checkpoint"))
    return read_table(spark, out.alerts, ALERT_COLUMNS)


def dual_rule_stream(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Score the PLC topic by both limit rules at once; return the alerts with each rule's verdict."""
    t = SensorTables(spark, root)
    m = t.model(model)
    folder = work_dir(spark, "dual_rule")
    out = jobs.PlcOutputs.under(folder)
    feed = TopicReplay(t.plc_messages(), folder)
    feed.run(jobs.start_plc_scoring(feed.stream(), m, out, f"{folder}/checkpoint", limit_rule="both"))
    return read_table(spark, out.alerts, DUAL_RULE_COLUMNS)


def run_sensor_streams(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Run the Pi ingest and PLC scoring streams side by side; return stored row counts."""
    t = SensorTables(spark, root)
    m = t.model(model)
    folder = work_dir(spark, "sensor_streams")
    out = jobs.PlcOutputs.under(f"{folder}/plc")
    pi_table = reading_table(f"{folder}/pi/pi_readings")
    plc_feed = TopicReplay(t.plc_messages(), f"{folder}/plc")
    pi_feed = TopicReplay(t.pi_messages(), f"{folder}/pi")
    plc_q = jobs.start_plc_scoring(plc_feed.stream(), m, out, f"{folder}/plc/checkpoint")
    pi_q = jobs.start_pi_ingest(pi_feed.stream(), pi_table, f"{folder}/pi/checkpoint")
    try:
        for i in range(max(len(plc_feed.slices), len(pi_feed.slices))):
            if i < len(plc_feed.slices):
                plc_feed.feed(i)
            if i < len(pi_feed.slices):
                pi_feed.feed(i)
            plc_q.processAllAvailable()
            pi_q.processAllAvailable()
    finally:
        plc_q.stop()
        pi_q.stop()
    counts = [(name, read_table(spark, tbl, READING_KEY).count()) for name, tbl in
              (("pi_readings", pi_table), ("plc_readings", out.readings),
               ("plc_quarantine", out.quarantine), ("plc_alerts", out.alerts))]
    return spark.createDataFrame(counts, "table string, rows bigint")


def stream_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per non-empty micro-batch of the PLC stream."""
    folder = work_dir(spark, "batch_counts")
    table = jobs.batch_count_table(f"{folder}/batch_counts")
    feed = TopicReplay(SensorTables(spark, root).plc_messages(), folder)
    feed.run(jobs.start_batch_counts(feed.stream(), table, f"{folder}/checkpoint"))
    return read_table(spark, table, ("batch_id", "messages"))


def topic_payloads(spark: SparkSession, root: str, topic_table: str = "plc_messages") -> DataFrame:
    """Each record's payload text from a topic table read as a stream."""
    t = SensorTables(spark, root)
    records = t.plc_messages() if topic_table == "plc_messages" else t.pi_messages()
    folder = work_dir(spark, f"payloads_{topic_table}")
    table = reading_table(f"{folder}/payloads", key=RECORD_KEY)
    feed = TopicReplay(records, folder)
    feed.run(jobs.start_payloads(feed.stream(), table, f"{folder}/checkpoint"))
    return read_table(spark, table, (*RECORD_KEY, "kafka_ts", "payload"))


def windowed_anomaly_counts(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Readings and flags per machine and 10-minute event-time window, from the stream."""
    t = SensorTables(spark, root)
    m = t.model(model)
    folder = work_dir(spark, "windowed_counts")
    table = jobs.window_table(f"{folder}/windowed_counts")
    feed = TopicReplay(t.plc_messages(), folder)
    feed.run(jobs.start_windowed_counts(feed.stream(), m, table, f"{folder}/checkpoint"))
    return read_table(spark, table, ("window_start", "machine_id", "readings", "anomalies"))


def machine_latest_state(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each machine's latest valid reading and score, kept by the stream."""
    t = SensorTables(spark, root)
    m = t.model(model)
    folder = work_dir(spark, "latest_state")
    table = jobs.state_table(f"{folder}/machine_state")
    feed = TopicReplay(t.plc_messages(), folder)
    feed.run(jobs.start_latest_state(feed.stream(), m, table, f"{folder}/checkpoint"))
    return read_table(spark, table, ("machine_id", "kafka_ts", *READING_KEY, "cluster", "distance", "is_anomaly"))


def alert_episode_stream(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Alert episodes kept current by the stream, late records merged in; return the episodes table."""
    t = SensorTables(spark, root)
    m = t.model(model)
    folder = work_dir(spark, "alert_episodes")
    flags = reading_table(f"{folder}/flags")
    feed = TopicReplay(t.plc_messages(), folder)
    feed.run(start_episode_stream(feed.stream(), m, flags, f"{folder}/checkpoint"))
    return read_episodes(spark, flags)


def silent_machine_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Alarms for silent machines that the stream ends with."""
    folder = work_dir(spark, "silent_machines")
    table = activity_table(f"{folder}/activity")
    feed = TopicReplay(SensorTables(spark, root).plc_messages(), folder)
    feed.run(start_activity_stream(feed.stream(), table, f"{folder}/checkpoint"))
    return read_alarms(spark, table)


# Each PLC record's payload, once per (partition, offset), stated over the table.
TOPIC_PAYLOADS_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, payload
FROM plc_messages
"""
