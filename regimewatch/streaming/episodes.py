"""Alert episodes kept current by a stream, late records merged in.

Each micro-batch adds its flagged readings to a table of flags.  Episodes are
grouped from the stored flags when they are read: flags are a small part of
all readings, and a late one that joins two episodes needs no rewriting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regimewatch.functions.schemas import READING_KEY
from regimewatch.operators import scoring
from regimewatch.operators.catalog import DEFAULT_FACTOR, Model
from regimewatch.operators.readings import valid_readings
from regimewatch.operators.sequences import EPISODE_GAP_SECONDS, alert_episodes
from regimewatch.operators.sinks import KeyedTable
from regimewatch.sources.tables import spread_records


def store_flags(flagged: DataFrame, flags: KeyedTable, batch: int | None = None) -> None:
    """Store the flagged readings of known machines."""
    flags.insert(flagged.where("machine_id is not null").select(*READING_KEY, "machine_id", "kafka_ts"), batch)


def start_episode_stream(records: DataFrame, model: Model, flags: KeyedTable, checkpoint: str,
                         trigger: str = "2 seconds", factor: float = DEFAULT_FACTOR) -> StreamingQuery:
    """Score PLC records as they arrive and store the flags that episodes are made of."""
    def each(batch: DataFrame, batch_id: int) -> None:
        valid = valid_readings(spread_records(batch))
        store_flags(scoring.anomaly_filter(scoring.anomaly_score(valid, model, factor)), flags, batch_id)

    return (records.writeStream.queryName(f"alert_episodes_{uuid.uuid4().hex[:8]}").foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())


def read_episodes(spark: SparkSession, flags: KeyedTable, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """The episodes of all flags stored so far."""
    stored = flags.read(spark)
    if stored is None:
        stored = spark.createDataFrame([], "machine_id long, kafka_ts timestamp")
    return alert_episodes(stored.select("machine_id", "kafka_ts"), gap_seconds)
