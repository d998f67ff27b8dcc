"""Short codes for vectors: each part of a vector becomes its nearest codebook entry.

The nearest entry is found by Orchard's search.  Every entry has a list of the
others, nearest first.  The search walks the list of the best entry so far and
moves to the list of any better one it meets.  An entry farther from the best
one than twice the vector's distance to it cannot be nearer, so the list is
left there.  Entries met before are skipped.  Vectors are processed many at once;
each is at its own place in its own list.

All arithmetic is on integers, so results do not depend on how rows are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import read_table
from regimewatch.session import work_dir

#: Parts of a vector, entries of each part's codebook (at most 64: one bit each), training rounds, steps of a component.
PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors searched at once.
CHUNK = 1 << 13
#: A label with more than this share of the rows is joined by a broadcast; there are at most as many as fit.
HOT_SHARE = 1e-3


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vector").isNotNull() & finite)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each row of ``part``, the first on a tie, and the squared distance."""
    apart = squared_distances(book[:, None], book[None])
    lists = np.argsort(apart, axis=1, kind="stable")
    limits = np.take_along_axis(apart, lists, 1)
    best = np.zeros(len(part), np.int64)
    distance = squared_distances(part, book[best])
    met, place = np.ones(len(part), np.uint64), np.zeros(len(part), np.int64)
    rows = np.arange(len(part))
    while len(rows):
        # Roots of the squares: twice as far is four times the square.
        rows = rows[(place[rows] < len(book))]
        rows = rows[limits[best[rows], place[rows]] <= 4 * distance[rows]]
        entry = lists[best[rows], place[rows]]
        place[rows] += 1
        bit = np.left_shift(np.uint64(1), entry.astype(np.uint64))
        new = (met[rows] & bit) == 0
        at, entry = rows[new], entry[new]
        met[at] |= bit[new]
        found = squared_distances(part[at], book[entry])
        better = (found < distance[at]) | ((found == distance[at]) & (entry < best[at]))
        at = at[better]
        best[at], distance[at], place[at] = entry[better], found[better], 0
    return best, distance


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and position within the part."""

    entries: np.ndarray

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of the batch, their vectors by part, and each part's nearest entry and squared distance."""
        parts, _, width = self.entries.shape
        for start in range(0, batch.num_rows, CHUNK):
            vectors = batch.column("vector").slice(start, CHUNK)
            if len(vectors.flatten()) != len(vectors) * parts * width:
                raise ValueError(f"a vector does not have {parts * width} components")
            cut = np.asarray(vectors.flatten()).reshape(len(vectors), parts, width)
            found = [nearest_entries(cut[:, p], self.entries[p]) for p in range(parts)]
            yield slice(start, start + len(vectors)), cut, *(np.stack(x, 1) for x in zip(*found))


def _stepped(vectors: DataFrame) -> DataFrame:
    """Components as whole numbers of steps, rounded down."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Train codebooks on all rows of (vec_id, vector), starting from the vectors with the smallest ids.

    Every task sums up the vectors of each entry before anything is shuffled.
    """
    first = [r.vector for r in _stepped(vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries)).collect()]
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    if len({*map(len, first)}) > 1 or len(first[0]) % parts:
        raise ValueError(f"vectors must have one length that {parts} divides")
    books = Codebooks(np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1))
    context = vectors.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(books)  # entries x length of a vector

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            sums, n = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
            for batch in batches:
                for _, cut, best, _ in books.assign(batch):
                    for p in range(len(sums)):
                        np.add.at(sums[p], best[:, p], cut[:, p])
                        n[p] += np.bincount(best[:, p], minlength=n.shape[1])
            p, e = np.nonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(e), pa.array([*sums[p, e]], pa.list_(pa.int64())), pa.array(n[p, e])],
                                             ["part", "entry", "sums", "n"])

        found = _stepped(vectors.select("vector")).mapInArrow(add, "part long, entry long, sums array<long>, n long")
        means = found.select("part", "entry", "n", F.posexplode("sums").alias("at", "x")).groupBy("part", "entry", "at").agg(
            F.expr("sum(x)").alias("x"), F.sum("n").alias("n")).collect()  # as many rows as the codebooks have components
        moved = books.entries.copy()
        for r in means:
            moved[r.part, r.entry, r["at"]] = r.x // r.n
        books = Codebooks(moved)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The rows of (vector, more columns) with the columns ``code``, two hex digits for each part, and ``error``.

    ``error`` is the squared distance to what the code stands for, in steps.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.drop_columns(["vector"])
            for rows, _, best, distance in shared.value.assign(batch):
                codes = [code.tobytes().hex() for code in best.astype(np.uint8)]
                part = others.slice(rows.start, len(codes))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codes), pa.array(distance.sum(1))],
                                                 [*part.schema.names, "code", "error"])

    others = vectors.drop("vector")
    return _stepped(vectors).mapInArrow(convert, others.selectExpr("*", "'' code", "0L error").schema)


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows with the same ``key``, nulls together.

    Rows of very frequent keys get their sum from a broadcast, which holds at
    most 1 / HOT_SHARE keys; only the other rows are shuffled.
    """
    totals = rows.groupBy(key).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("key_rows"))
    bound = (totals.agg(F.sum("key_rows")).first()[0] or 0) * HOT_SHARE
    hot = totals.where(F.col("key_rows") > bound).withColumnRenamed(key, "hot_key").drop("key_rows")
    near = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("hot_key")), "left")
    rare = totals.where(F.col("key_rows") <= bound).select(F.col(key).alias("rare_key"), F.col(name).alias("rare_total"))
    apart = near.where(F.col(name).isNull()).join(rare, F.col(key).eqNullSafe(F.col("rare_key")))
    return near.where(F.col(name).isNotNull()).drop("hot_key").union(apart.drop("hot_key", name, "rare_key").withColumnRenamed("rare_total", name))


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, and the error of all embeddings with its label."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector")))
    books = fit_codebooks(vectors)
    path = work_dir(spark, "vector-codes")
    encode(vectors, books).write.parquet(path)
    coded = with_group_total(spark.read.parquet(path), "label", "error", "label_error")
    digest = F.sha2(F.lit(",".join(map(str, books.entries.ravel().tolist()))), 256)
    return coded.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
