"""Alarms for machines that fall silent, kept right by a stream.

The stream keeps, for each machine and bucket of time, its first and last
message.  Alarms follow from these whenever they are read: one is open as soon
as any record is newer than a machine's last message by more than the limit,
and the machine's next message clears it.  A late record changes its bucket
however late it comes, which withdraws, shortens or splits the alarm it falls
into.  State grows by one row per machine and bucket, not with the messages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regimewatch.functions.schemas import PLC_MESSAGE
from regimewatch.operators.decode import explode_messages
from regimewatch.operators.sequences import OUTAGE_SECONDS, activity, outages
from regimewatch.operators.sinks import KeyedTable

ALARM = "machine_id long, last_seen timestamp, due_at timestamp, cleared_at timestamp"


def activity_table(path: str) -> KeyedTable:
    return KeyedTable(path, ("machine_id", "bucket"))


def start_activity_stream(records: DataFrame, table: KeyedTable, checkpoint: str, trigger: str = "2 seconds",
                          limit_seconds: int = OUTAGE_SECONDS) -> StreamingQuery:
    """Keep the activity of all machines current in ``table``.

    Records without a readable message count for nobody, but tell the time.
    """
    messages = explode_messages(records, "payload", PLC_MESSAGE, ["kafka_ts"], outer=True)
    sent = messages.select("kafka_ts", F.when(F.col("msg.value").isNotNull(), F.col("msg").getField("Machine Id")).alias("machine_id"))

    def each(batch: DataFrame, batch_id: int) -> None:
        table.insert(batch, batch_id, unique=True)

    return (activity(sent, limit_seconds).writeStream.queryName(f"activity_{uuid.uuid4().hex[:8]}").foreachBatch(each)
            .outputMode("update").option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())


def read_alarms(spark: SparkSession, table: KeyedTable, limit_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """All alarms so far; those of machines that are still silent have no ``cleared_at``."""
    active = table.read(spark)
    if active is None:
        return spark.createDataFrame([], ALARM)
    newest = active.select(F.max("last_seen")).scalar()
    due = F.timestamp_micros(F.unix_micros("last_seen") + limit_seconds * 1_000_000)
    return outages(active, newest, limit_seconds).select(
        "machine_id", "last_seen", due.alias("due_at"), F.col("seen_again").alias("cleared_at"))
