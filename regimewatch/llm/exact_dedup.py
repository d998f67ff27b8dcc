"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is
reduced to one row per digest, the digests that the index lacks are found
with a sort-merge anti-join, and only those are appended.  The index side of
each join is read bucket by bucket and never shuffled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import WHITE_SPACE, read_table, shuffle_width, whole
from regimewatch.session import work_dir


#: A digest is hot when it has more than one row in so many; the rows of hot digests are never gathered.
HOT_DIGESTS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text without its ASCII white space."""
    return F.sha2(F.translate(text, WHITE_SPACE, ""), 256)


@dataclass(frozen=True)
class DigestIndex:
    """A catalog table of known digests: (digest, keep_id), bucketed and sorted by digest."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, table: str, path: str, buckets: int | None = None) -> DigestIndex:
        """Attach the index stored at ``path``, or start an empty one there.

        ``buckets`` is fixed when the index is created and must be the same
        at every later opening.
        """
        buckets = buckets or shuffle_width(spark)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        return cls(spark, table, buckets)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """De-duplicate a batch of (doc_id, text) against the index and itself.

        Texts are equal when they are the same without ASCII white space; a
        null text counts as empty, and empty texts equal each other.  A text
        the index knows keeps the document stored there.  Of the batch's
        equal new texts, the one with the most characters stays, then the
        smallest doc_id (null ids last).  Returns, per row of the batch,
        doc_id, keep_id, group_size (rows of this batch with the text), kept
        and text_sha256.  An empty batch gives no rows.  Adding a batch again
        after a failure gives the same result and stores nothing twice.
        """
        path = work_dir(self.spark, "digests")
        text = whole("text")
        docs.select(
            "doc_id", F.char_length(text).alias("n_chars"), F.unhex(text_digest(text)).alias("digest")
        ).write.parquet(path)
        rows = self.spark.read.parquet(path)
        groups = rows.groupBy("digest").agg(
            F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id"))).alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        )
        (groups.select("digest", "keep_id")
         .join(self.read().hint("merge"), "digest", "left_anti")
         .repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))
        decided = groups.drop("keep_id").join(self.read().hint("merge"), "digest")
        hot = F.col("group_size") > rows.count() // HOT_DIGESTS
        copies = F.broadcast(decided.where(hot))  # fewer than HOT_DIGESTS rows
        spread = rows.join(F.broadcast(groups.where(hot).select("digest")), "digest", "left_anti")
        return rows.join(copies, "digest").unionByName(spread.join(decided.where(~hot), "digest")).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def deduplicate(docs: DataFrame) -> DataFrame:
    """The decisions of ``DigestIndex.add`` for one batch and a new index."""
    spark = docs.sparkSession
    name = f"digest_index_{uuid.uuid4().hex[:12]}"
    return DigestIndex.open(spark, name, work_dir(spark, "digest-index")).add(docs)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays of all documents with its text."""
    return deduplicate(read_table(spark, data_dir, "documents"))
