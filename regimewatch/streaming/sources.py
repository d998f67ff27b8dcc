"""Streaming sources with the columns of a topic record.

Every streaming job consumes a DataFrame with the ``TOPIC_RECORD`` columns
(kafka_partition, kafka_offset, kafka_ts, topic, msg_key, payload), whether
it comes from a broker or from files landed in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.functions.schemas import TOPIC_RECORD
from regimewatch.functions.time import bucket_of
from regimewatch.operators.sequences import with_arrival_time


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str,
                starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to one topic with its own consumer group; keep the payload text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("kafka.group.id", group_id)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def landed_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files in ``path``, read as a stream."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path).select(*TOPIC_RECORD.fieldNames())


# Width of one replay slice, in arrival time.
REPLAY_SLICE_MICROS = 7 * 24 * 3_600_000_000


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


class TopicReplay:
    """Replay a stored topic table into a landing folder in arrival order.

    A backfill runs stored records through the streaming job as a broker
    would have delivered them.  Records are staged once, grouped into slices
    by arrival time (when the producer wrote them, which for a late record is
    after its create time), and each slice is appended to the landing folder
    only after the stream has processed the previous one.  A streaming job
    reading the landing folder therefore sees every partition advance
    together, with late records late by as much as they really were.
    """

    def __init__(self, records: DataFrame, folder: str, slice_micros: int = REPLAY_SLICE_MICROS) -> None:
        spark = records.sparkSession
        self.spark = spark
        self.staging = f"{folder}/staged"
        self.landing = f"{folder}/landed"
        staged = with_arrival_time(records, dedupe=False).withColumn("slice", bucket_of(F.col("arrival_ts"), slice_micros))
        staged.select(*TOPIC_RECORD.fieldNames(), "slice").write.partitionBy("slice").parquet(self.staging)
        stored = spark.read.parquet(self.staging)
        self.slices = sorted(r["slice"] for r in stored.select("slice").distinct().collect())
        _mkdirs(spark, self.landing)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The landing folder as a streaming source."""
        return landed_topic(self.spark, self.landing, max_files_per_trigger)

    def feed(self, index: int) -> None:
        """Append slice ``index`` (in arrival order) to the landing folder."""
        part = self.spark.read.parquet(self.staging).where(F.col("slice") == F.lit(self.slices[index]))
        part.select(*TOPIC_RECORD.fieldNames()).write.mode("append").parquet(self.landing)

    def run(self, *queries) -> None:
        """Feed every slice, letting each query finish it before the next arrives."""
        try:
            for i in range(len(self.slices)):
                self.feed(i)
                for q in queries:
                    q.processAllAvailable()
        finally:
            for q in queries:
                q.stop()
