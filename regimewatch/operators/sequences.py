"""Order-dependent reports that must not put one machine or partition in one task.

A plain window partitioned by machine (or by topic partition) sends all of a
hot key's rows to a single task.  These operators cut each key's sequence
into fixed buckets (of time or of offsets), run the window inside each
bucket, and carry what a bucket needs from the buckets before it through a
second window over the per-bucket summaries, which hold one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimewatch.functions.time import MICROS_PER_HOUR, bucket_of

# Quiet gap that ends an alert episode.
EPISODE_GAP_SECONDS = 30 * 60

# Silence after which a machine counts as out.
OUTAGE_SECONDS = 6 * 3600

# Offsets per block when scanning a topic partition in order.
OFFSET_BLOCK = 1 << 18


def alert_episodes(flagged: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS,
                   bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Group each machine's flagged readings into episodes split by quiet gaps.

    A reading continues the current episode when it comes less than
    ``gap_seconds`` after the previous flagged reading of its machine, by
    ``kafka_ts``; equal times stay together.  Each episode is labelled by the
    time of the reading that starts it, so the final step is an ordinary
    partial aggregation.
    """
    gap_us = gap_seconds * 1_000_000
    f = flagged.where(F.col("machine_id").isNotNull()).select(
        "machine_id", "kafka_ts", bucket_of(F.col("kafka_ts"), bucket_micros).alias("bucket"),
        F.unix_micros("kafka_ts").alias("us"))
    in_bucket = Window.partitionBy("machine_id", "bucket").orderBy("us")
    f = f.withColumn("prev_us", F.lag("us").over(in_bucket))
    f = f.withColumn("inner_start", F.col("prev_us").isNotNull() & (F.col("us") - F.col("prev_us") >= gap_us))

    buckets = f.groupBy("machine_id", "bucket").agg(
        F.min("us").alias("min_us"), F.max("us").alias("max_us"),
        F.max(F.when(F.col("inner_start"), F.col("us"))).alias("last_inner_start"))
    by_bucket = Window.partitionBy("machine_id").orderBy("bucket")
    prev_max = F.lag("max_us").over(by_bucket)
    buckets = buckets.withColumn(
        "first_starts", prev_max.isNull() | (F.col("min_us") - prev_max >= gap_us))
    buckets = buckets.withColumn(
        "last_start", F.coalesce("last_inner_start", F.when(F.col("first_starts"), F.col("min_us"))))
    buckets = buckets.withColumn(
        "carried", F.last("last_start", ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)))

    joined = f.join(buckets.select("machine_id", "bucket", "min_us", "first_starts", "carried"),
                    ["machine_id", "bucket"])
    is_start = F.col("inner_start") | (F.col("first_starts") & (F.col("us") == F.col("min_us")))
    own = F.max(F.when(is_start, F.col("us"))).over(in_bucket)
    labelled = joined.withColumn("start_us", F.coalesce(own, F.col("carried")))
    return labelled.groupBy("machine_id", "start_us").agg(
        F.max("kafka_ts").alias("episode_end"), F.count(F.lit(1)).alias("anomalies")).select(
        "machine_id", F.timestamp_micros("start_us").alias("episode_start"), "episode_end", "anomalies")


def activity(messages: DataFrame, limit_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """(machine_id, bucket, first_ts, last_seen): when machines sent their first and last message of a bucket.

    Two messages in one bucket as wide as the limit are never farther apart
    than that, so outages need no other times.  Also works on a stream.
    """
    return messages.groupBy("machine_id", bucket_of(F.col("kafka_ts"), limit_seconds * 1_000_000).alias("bucket")).agg(
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_seen"))


def outages(active: DataFrame, newest: Column, limit_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """(machine_id, last_seen, seen_again, silent_micros): spells of ``activity`` without messages for over the limit.

    A machine silent for longer than the limit up to ``newest`` has one more
    row, without ``seen_again``.
    """
    following = F.lead("first_ts").over(Window.partitionBy("machine_id").orderBy("bucket"))
    silent = F.unix_micros(F.coalesce("seen_again", newest)) - F.unix_micros("last_seen")
    return active.where("machine_id is not null").withColumn("seen_again", following).select(
        "machine_id", "last_seen", "seen_again", silent.alias("silent_micros")).where(
        F.col("silent_micros") > limit_seconds * 1_000_000)


def machine_outages(messages: DataFrame, newest: Column, limit_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Spells longer than ``limit_seconds`` in which a machine of (machine_id, kafka_ts) sent nothing."""
    known = messages.where("machine_id is not null and kafka_ts is not null")
    return outages(activity(known, limit_seconds), newest, limit_seconds).select(
        "machine_id", "last_seen", "seen_again", (F.col("silent_micros") / MICROS_PER_HOUR).alias("silent_hours"))


def with_arrival_time(records: DataFrame, block: int = OFFSET_BLOCK, dedupe: bool = True) -> DataFrame:
    """Add ``max_earlier_ts`` and ``arrival_ts`` to each record (each once, with ``dedupe``).

    ``max_earlier_ts`` is the latest create time among records of the same
    topic partition with a smaller offset; ``arrival_ts`` is the later of it
    and the record's own create time, the producer clock when the record was
    written.  Offsets are cut into blocks so a busy partition is spread over
    many tasks; each block learns the maximum of the blocks before it from a
    window over one row per block.
    """
    r = records.withColumn("block", F.floor(F.col("kafka_offset") / F.lit(block)))
    # One shuffle: de-duplicate and order within the same (partition, block) split.
    r = r.repartition("kafka_partition", "block")
    if dedupe:
        r = r.dropDuplicates(["kafka_partition", "block", "kafka_offset"])
    in_block = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset")
    r = r.withColumn("inner_max", F.max("kafka_ts").over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = r.groupBy("kafka_partition", "block").agg(F.max("kafka_ts").alias("block_max"))
    by_block = Window.partitionBy("kafka_partition").orderBy("block")
    blocks = blocks.select("kafka_partition", "block", F.max("block_max").over(
        by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    out = r.join(blocks, ["kafka_partition", "block"]).withColumn(
        "max_earlier_ts", F.greatest("inner_max", "carried"))
    # A repeated copy of a record sees its twin as earlier; its arrival is the same.
    out = out.withColumn("arrival_ts", F.greatest("kafka_ts", "max_earlier_ts"))
    return out.drop("block", "inner_max", "carried")


def late_records(records: DataFrame, min_lateness_seconds: float = 60.0,
                 block: int = OFFSET_BLOCK) -> DataFrame:
    """Records created well before a record written earlier in their partition.

    ``max_earlier_ts`` is the latest create time among records of the same
    topic partition with a smaller offset.  Each record counts once.
    """
    r = with_arrival_time(records.select("kafka_partition", "kafka_offset", "kafka_ts"), block)
    lateness = (F.unix_micros("max_earlier_ts") - F.unix_micros("kafka_ts")) / F.lit(1e6)
    return r.select("kafka_partition", "kafka_offset", "kafka_ts", "max_earlier_ts",
                    lateness.alias("lateness_seconds")).where(
        F.col("lateness_seconds") > F.lit(float(min_lateness_seconds)))
