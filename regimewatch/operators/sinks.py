"""Parquet tables that streams append to, with one row per key for readers.

Every row carries the number of its batch and the time of the write it came
with.  A batch that is written again, after a failure for example, counts as it
was written last, and of several rows with one key the newest counts.  Writes
only append to the partition of their batch number, so their cost follows the
batch and not the table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns a table adds to its rows, and the one it is partitioned by.
BATCH, WRITTEN, SPAN = "batch_number", "written_at", "batch_span"
#: Batches in a partition: about an hour of a stream with a batch every two seconds.
SPAN_BATCHES = 1800
#: Stored rows that a task gathers by key when a large table is read.
TASK_ROWS = 250_000


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with unique ``key`` columns and one writer at a time.

    With ``newest_by``, the row that is greatest in those columns counts,
    whenever it was written, so a late arrival never replaces a newer row.
    """

    path: str
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()

    def _counting(self, spark: SparkSession) -> DataFrame | None:
        """The rows that the last write of their batch wrote; None when nothing was written yet."""
        try:
            rows = spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        # Few batches are ever written twice, so the rows stay where they are instead of being gathered by batch.
        again = rows.groupBy(BATCH).agg(F.max(WRITTEN).alias("last"), F.min(WRITTEN).alias("first")).where("first < last")
        return rows.join(F.broadcast(again.select(BATCH, "last")), BATCH, "left").where(
            F.col("last").isNull() | (F.col(WRITTEN) == F.col("last"))).select(*rows.columns)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The table's rows, one per key; None when nothing was written yet.

        Rows of a large table are dealt to a number of tasks that follows its
        size, so that none outgrows its memory.
        """
        rows = self._counting(spark)
        if rows is None:
            return None
        tasks = spark.read.parquet(self.path).count() // TASK_ROWS  # counted from the files' footers
        if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(tasks, *self.key)
        newest = F.max_by(F.struct(*rows.drop(BATCH, WRITTEN, SPAN).columns), F.struct(*self.newest_by, WRITTEN))
        return rows.groupBy(*self.key).agg(newest.alias("r")).select("r.*")

    def insert(self, df: DataFrame, batch: int | None = None, unique: bool = False) -> None:
        """Store rows; those of an earlier write of the same ``batch`` no longer count.

        Without a number, the rows are a batch of their own.  ``unique`` says
        that they are already one per key.
        """
        now = time.time_ns() // 1000
        number, span = (-now, -1) if batch is None else (batch, batch // SPAN_BATCHES)
        rows = (df if unique else df.dropDuplicates(list(self.key))).withColumns(
            {BATCH: F.lit(number).cast("long"), WRITTEN: F.lit(now).cast("long")})
        rows.write.mode("append").parquet(f"{self.path}/{SPAN}={span}")

    def compact(self, spark: SparkSession) -> None:
        """Rewrite each partition as few files, without rows of repeated batches; readers see no difference.

        Rows keep their batch numbers, so a batch that is written again later
        still replaces its own.  A large partition is dealt to as many tasks as
        its size needs, with a file from each.  Spark puts the new files in place
        once all are written.  Run this while the stream is stopped or between its batches.
        """
        rows = self._counting(spark)
        if rows is not None:
            rows.hint("rebalance", SPAN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                SPAN).parquet(self.path)


def reading_table(path: str, key: tuple[str, ...] = ("kafka_partition", "kafka_offset", "msg_index")) -> KeyedTable:
    """A table keyed by topic record and message."""
    return KeyedTable(path, key)


@dataclass(frozen=True)
class ExternalTable:
    """A table in an external store reached through a Spark data source.

    For stores whose appends are upserts by primary key (Cassandra, for
    example, keyed by the record key columns), re-writing a batch stores
    nothing twice.  ``insert`` takes the same arguments as
    ``KeyedTable.insert``; the store needs no batch number.
    """

    format: str
    options: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ("kafka_partition", "kafka_offset", "msg_index")

    def insert(self, df: DataFrame, batch: int | None = None, unique: bool = False) -> None:
        rows = df if unique else df.dropDuplicates(list(self.key))
        rows.write.format(self.format).options(**dict(self.options)).mode("append").save()


def cassandra_table(keyspace: str, table: str, **options: str) -> ExternalTable:
    """A Cassandra table written through the Spark Cassandra connector."""
    opts = {"keyspace": keyspace, "table": table, **options}
    return ExternalTable("org.apache.spark.sql.cassandra", tuple(sorted(opts.items())))
