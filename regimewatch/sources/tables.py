"""Batch readers.

Every reader takes a path and returns a DataFrame with a fixed schema, so
that no job depends on schema inference and Parquet scans only read the
columns and row groups a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.functions.schemas import CENTERS_TABLE, LIMITS_TABLE, TOPIC_RECORD


def read_topic_table(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Landed topic records: partition, offset, create time, key and payload.

    With ``spread``, a scan that yields fewer splits than the cluster has
    cores (a few large row groups) is hash-partitioned by record key, so
    JSON decoding runs on every core.  The same partitioning satisfies the
    later de-duplication of decoded rows, which then needs no shuffle of its
    own.  A scan that already has enough splits is left alone.
    """
    df = spark.read.schema(TOPIC_RECORD).parquet(path)
    if spread:
        df = spread_records(df)
    return df


def spread_records(records: DataFrame) -> DataFrame:
    """Hash-partition records by (kafka_partition, kafka_offset) when under-split."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "kafka_partition", "kafka_offset")


def read_history_table(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Historical PLC files already landed as rows of (path, content, ...).

    With ``spread``, an under-split scan is hash-partitioned by path so the
    files are parsed on every core.
    """
    df = spark.read.parquet(path).select("path", "content", "modified", "size_bytes")
    if spread and df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        df = df.repartition(spark.sparkContext.defaultParallelism, "path")
    return df


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Historical PLC files straight from storage, one row per whole file.

    Gives the same columns as a landed history table.  Whole-file reads
    cannot split a file, so parallelism comes from the number of files.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.octet_length("value").cast("bigint").alias("size_bytes"),
    )


def read_centers(spark: SparkSession, path: str) -> DataFrame:
    """Saved model centres.

    The schema is explicit so model names stay text: partition inference
    would otherwise turn models '007' and '7' into the same integer.
    """
    return spark.read.schema(CENTERS_TABLE).parquet(path).select(*CENTERS_TABLE.fieldNames())


def read_limits(spark: SparkSession, path: str) -> DataFrame:
    """Saved per-cluster limits (mean training distance to the centre)."""
    return spark.read.schema(LIMITS_TABLE).parquet(path).select(*LIMITS_TABLE.fieldNames())


def read_catalog(spark: SparkSession, centers_path: str, limits_path: str) -> tuple[DataFrame, DataFrame]:
    """The centres and limits in force: of each model, the run whose second part was saved last.

    A run without centres or without limits is passed over, as after a stop
    between their two writes.  A model without any whole run keeps all its rows.
    """
    centers, limits = read_centers(spark, centers_path), read_limits(spark, limits_path)
    saved = spark.read.schema(LIMITS_TABLE).parquet(limits_path).groupBy("model", "run_id").agg(
        F.max("_metadata.file_modification_time").alias("saved_at"))
    whole = saved.join(centers.select("model", "run_id").distinct(), ["model", "run_id"])
    current = whole.groupBy("model").agg(F.max_by("run_id", F.struct("saved_at", "run_id")).alias("current"))
    in_force = lambda rows: rows.join(current, "model", "left").where("current is null or run_id = current").select(*rows.columns)
    return in_force(centers), in_force(limits)
