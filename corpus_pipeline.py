"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept.  Results are written
to the shared work folder and read again, so a stage never repeats earlier
ones.  A document without a doc_id is never dropped by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimewatch.llm import decontaminate, exact_dedup, near_dedup, packing, toxicity
from regimewatch.llm.texts import read_table
from regimewatch.session import work_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier chain, fitted to the labelled documents, finds toxic."""
    chain = toxicity.fit_chain(docs, toxicity.read_labels(spark, data_dir), ("junk", "toxic"))
    return toxicity.without(docs, chain, "toxic")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return _without(docs, exact_dedup.deduplicate(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a run of words with a benchmark item."""
    return _without(docs, decontaminate.shared_runs(docs, read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences; one row per piece, with its ids."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontaminate", drop_contaminated),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the pieces of the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
