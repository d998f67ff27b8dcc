"""What the environment sensors reported while alert episodes lasted.

Sensor readings name no machine, so each one belongs to every episode that is
open at its time.  Episodes and readings are never paired.  Time is cut into
buckets no wider than the lead that every episode gets.  An episode then starts
and ends in different buckets, and its readings are the rest of its first
bucket, the buckets between, and the first part of its last bucket.  Running
sums give each of these in one lookup.

Sums only ever add up, so one extreme value spoils no other episode.  Readings
are first added up by time; times come in milliseconds, which bounds a bucket
however many sensors report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimewatch.functions.columns import is_finite

#: Time before an episode that counts as part of it.
LEAD_SECONDS = 600

SUMS = ("pi_readings", "vibration_events", "co_events", "temperatures", "temperature", "humidities", "humidity")


def _by_time(pi: DataFrame) -> DataFrame:
    """Counts and sums of the readings of each moment."""
    known = lambda name: F.when(is_finite(F.col(name)), F.col(name))
    return pi.groupBy(F.unix_micros("kafka_ts").alias("at")).agg(
        F.count(F.lit(1)).alias("pi_readings"),
        F.count_if(F.col("vibration_detected") == 1).alias("vibration_events"),
        F.count_if(F.col("carbon_monoxide_detected") == 1).alias("co_events"),
        F.count(known("temperature")).alias("temperatures"), F.sum(known("temperature")).alias("temperature"),
        F.count(known("humidity")).alias("humidities"), F.sum(known("humidity")).alias("humidity"))


def _running(times: DataFrame, edges: DataFrame, bucket: Column, order: Column, kind: str) -> DataFrame:
    """For each edge, the sums over its bucket up to and including its time, in the given order."""
    both = times.withColumn("edge", F.lit(0)).unionByName(edges.select("at", F.lit(1).alias("edge")), allowMissingColumns=True)
    so_far = Window.partitionBy("bucket").orderBy(order, "edge").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("bucket", bucket).select(
        F.lit(kind).alias("kind"), "at", "edge", *(F.sum(c).over(so_far).alias(c) for c in SUMS)).where("edge = 1").drop("edge")


def episode_conditions(episodes: DataFrame, pi: DataFrame, lead_seconds: int = LEAD_SECONDS) -> DataFrame:
    """Alert episodes with the sensor readings from ``lead_seconds`` before their start to their end.

    ``episodes`` has machine_id, episode_start, episode_end and anomalies, one
    row per machine and start; ``pi`` has normalised sensor readings, each once.
    An episode without readings keeps its row, with counts of 0 and null means.
    """
    if lead_seconds < 1:
        raise ValueError("the lead must be at least a second")
    width = lead_seconds * 1_000_000
    bucket = F.floor(F.col("at") / width)
    times = _by_time(pi.where("kafka_ts is not null"))
    spans = episodes.select("machine_id", "episode_start", "episode_end", "anomalies",
                            (F.unix_micros("episode_start") - width).alias("from"), F.unix_micros("episode_end").alias("upto"))
    whole = times.groupBy(bucket.alias("at")).agg(*(F.sum(c).alias(c) for c in SUMS)).withColumn("kind", F.lit("whole"))
    sums = whole.unionByName(
        _running(times, spans.select(F.col("from").alias("at")).distinct(), bucket, F.desc("at"), "from")).unionByName(
        _running(times, spans.select(F.col("upto").alias("at")).distinct(), bucket, F.asc("at"), "upto"))
    # Flags of an episode are less than half an hour apart, so its buckets grow with its flags.
    first, last = F.floor(F.col("from") / width), F.floor(F.col("upto") / width)
    between = F.when(last - first > 1, F.sequence(first + 1, last - 1)).otherwise(F.array().cast("array<bigint>"))
    lookup = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.alias("at"))
    wanted = F.concat(F.array(lookup("from", F.col("from")), lookup("upto", F.col("upto"))),
                      F.transform(between, lambda b: lookup("whole", b)))
    key = ("machine_id", "episode_start", "episode_end", "anomalies")
    found = spans.select(*key, F.explode(wanted).alias("w")).select(*key, "w.*").join(sums, ["kind", "at"], "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return found.groupBy(*key).agg(
        *map(total, SUMS[:3]), (F.sum("temperature") / F.nullif(F.sum("temperatures"), F.lit(0))).alias("mean_temperature"),
        (F.sum("humidity") / F.nullif(F.sum("humidities"), F.lit(0))).alias("mean_humidity"))
