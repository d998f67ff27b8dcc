"""Near-duplicate documents by MinHash with tensored tables.

A table key is a pair: one value from a first small collection of sketches,
one from a second.  ``SIDE`` sketches on each side give ``SIDE`` squared tables,
so the number of minimum hashes grows with the square root of the tables.
Tables are only formed from sketches that another document shares.  Documents
are joined in a few rounds.  In each, every group is compared once, with the group
that it meets in most buckets, so a large group of copies costs one comparison
for each copy.  A prefix filter finishes groups that still meet in a bucket, and
misses no link between them.  Every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.hashing import stretch_hashes
from regimewatch.llm.texts import read_table, spaced_words
from regimewatch.session import work_dir

#: Words of a shingle, and the least similarity of linked documents in per cent.
SHINGLE, SIMILARITY = 5, 80
#: Sketches on each side, and minimum hashes in a sketch.
SIDE, HASHES = 16, 5
#: Rounds in which each group is compared with one other.
ROUNDS = 4
#: Bits of the filter for documents with candidates; they are sent as at most a million rows.
FILTER_BITS = 1 << 26
#: Shingles hashed at once.
CHUNK = 1 << 14

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (2 * SIDE * HASHES, 1), np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of so many words; a shorter text is one run, no words none."""
    found = spaced_words(text)
    if not found:
        return np.zeros(0, np.uint64)
    lengths = np.array([len(w) for w in found])
    end = np.cumsum(lengths + 1) - 1
    start, words = end - lengths, min(words, len(found))
    return np.unique(stretch_hashes(np.frombuffer(b" ".join(found), np.uint8), start[:len(found) - words + 1], end[words - 1:]))


def sketches(shingles: np.ndarray) -> np.ndarray:
    """The 2 x SIDE sketches of a set: each a hash of HASHES minima."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    mixed = shingles ^ (shingles >> np.uint64(31))
    for at in range(0, len(mixed), CHUNK):
        low = np.minimum(low, (mixed[at:at + CHUNK] * _FACTORS).min(1))
    low = (low ^ (low >> np.uint64(33))).reshape(2 * SIDE, HASHES)
    key = np.zeros(2 * SIDE, np.uint64)
    for column in low.T:
        key = (key ^ column) * np.uint64(0xFF51AFD7ED558CCD)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, keys), stored; sets without shingles have no keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([sketches(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "keys"])

    path = work_dir(docs.sparkSession, "sketches")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, keys array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _stored(df: DataFrame, name: str) -> DataFrame:
    df.write.parquet(path := work_dir(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)


def _buckets(sets: DataFrame) -> DataFrame:
    """(table, doc_id), stored: the table keys of (doc_id, keys) that several documents have."""
    single = sets.select("doc_id", F.posexplode("keys").alias("slot", "key"))
    shared = single.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = single.join(shared, ["slot", "key"]).groupBy("doc_id").agg(F.collect_list(F.struct("slot", "key")).alias("s"))
    left, right = F.filter("s", lambda x: x["slot"] < SIDE), F.filter("s", lambda x: x["slot"] >= SIDE)
    tables = own.select("doc_id", F.explode(F.flatten(F.transform(left, lambda a: F.transform(
        right, lambda b: F.xxhash64(a["slot"], a["key"], b["slot"], b["key"]))))).alias("table"))
    held = tables.groupBy("table").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return _stored(tables.join(held, "table"), "buckets")


def _meeting(buckets: DataFrame, roots: DataFrame | None, turn: int) -> DataFrame:
    """(table, doc_id, root, hub): rows of buckets with several groups, and a document of one of these.

    ``turn`` decides which group of a bucket, and which document of it, the others meet; its own rows have no hub.
    """
    root = F.col("doc_id").alias("root")
    grouped = buckets.select("table", "doc_id", root) if roots is None else buckets.join(
        roots.toDF("doc_id", "root"), "doc_id", "left").select("table", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    order = lambda c: (F.xxhash64(c, F.lit(turn)) if turn else F.col(c)).alias(f"{c}_order")
    first = F.min(F.struct(order("root"), "root", order("doc_id"), "doc_id")).alias("hub")
    hubs = grouped.groupBy("table").agg(first, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return grouped.join(hubs.select("table", "hub"), "table").select(
        "table", "doc_id", "root", F.when(F.col("root") != F.col("hub.root"), F.col("hub.doc_id")).alias("hub"))


def _next_pairs(buckets: DataFrame, roots: DataFrame | None, turn: int) -> DataFrame:
    """(a, b), stored: for each group, the two documents that share most buckets with it in one and a hub as the other."""
    met = _meeting(buckets, roots, turn).where("hub is not null").groupBy("root", "doc_id", "hub").agg(F.count(F.lit(1)).alias("n"))
    best = met.groupBy("root").agg(F.max(F.struct("n", "doc_id", "hub")).alias("m"))
    return _stored(best.select(F.least("m.doc_id", "m.hub").alias("a"), F.greatest("m.doc_id", "m.hub").alias("b")).distinct(), "candidates")


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All documents with one of the ids and few others, without a shuffle.

    Every id sets one bit of a filter whose size does not depend on the data.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word = F.floor(bit / 64).alias("word")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bits = ids.groupBy(word).agg(F.bit_or(mask).alias("bits"))
    return docs.withColumn("word", word).join(F.broadcast(bits), "word").where(mask.bitwiseAND(F.col("bits")) != 0).drop("word", "bits")


def _shingled(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents with the distinct ``ids``, stored."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words).tobytes() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    path = work_dir(docs.sparkSession, "shingles")
    texts = _likely(docs.select(F.col("doc_id").cast("long"), "text"), ids)
    # The ids grow with the documents, so they are joined by a shuffle at every size.
    # A semi-join would be moved below the filter.
    texts.join(ids.hint("merge"), "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        shingle, "doc_id long, shingles binary").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets of shingles are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= similarity * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def _between_groups(apart: DataFrame, roots: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of different groups that may still be linked; none that is linked is missing.

    ``apart`` lists the groups that meet another one in a bucket.  In these, shingles
    are ordered: first those of one group only, then by how many documents have
    them.  Linked documents share one of the first few in this order, and enough
    of both is left from the first that they share.
    """
    spark = sets.sparkSession

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, root, shingles in zip(*(batch.column(c) for c in ("doc_id", "root", "shingles"))):
                found = np.frombuffer(shingles.as_py(), np.int64)
                same = lambda value: pa.array(np.full(len(found), value, np.int64))
                yield pa.RecordBatch.from_arrays([same(doc_id.as_py()), same(root.as_py()), same(len(found)), pa.array(found)],
                                                 ["doc_id", "root", "n", "shingle"])

    groups = sets.select("doc_id").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("root"))
    single = sets.join(groups.join(apart, "root", "left_semi"), "doc_id").select("doc_id", "root", "shingles").mapInArrow(
        rows, "doc_id long, root long, n long, shingle long")
    common = single.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("holders"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    first = single.join(common.select("shingle", "holders"), "shingle").groupBy("doc_id", "root", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("s"))
    first = first.withColumn("common", F.size("s")).withColumn(
        "take", (F.col("common") + 1 - F.ceil(F.col("n") * similarity / 100)).cast("int")).where("take > 0")
    path = work_dir(spark, "prefixes")
    first.select("doc_id", "root", "n", "common", F.posexplode(F.slice("s", F.lit(1), F.col("take"))["shingle"]).alias("at", "shingle")).select(
        "doc_id", "root", "n", "shingle", (F.col("common") - F.col("at")).alias("left")).write.parquet(path)
    first = spark.read.parquet(path)
    # The largest group of a shingle is not compared with itself.
    largest = first.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max_by("root", "count").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    others = first.join(largest, "shingle").where("root != largest").select(
        "shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "root", "n", "left")])
    most = F.least("left", "other_left")
    return first.join(others, "shingle").where("root != other_root").where(
        100 * most >= similarity * (F.col("n") + F.col("other_n") - most)).select(
        F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of the edges (a, b) is connected with.

    Every round links each node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until only stars are left.  Rounds are stored, so
    a lost executor does not undo earlier ones.
    """
    spark, before = edges.sparkSession, None

    def stored(df: DataFrame) -> DataFrame:
        df.write.parquet(path := work_dir(spark, "links"))
        return spark.read.parquet(path)

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", "m"))
                       .where("a != b").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Group rows of (doc_id, text) whose sets of word runs are similar, also through others.

    Words stand between ASCII white space, A-Z in lower case.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id of the group.  Texts
    without words, null ones too, are linked with nothing.  Rows that repeat a
    doc_id should have one text; any of them may stand for it.  Rows without
    an id are returned with a null component_id.
    """
    sketched = _sketched(docs, words)
    full = sketched.where("n_shingles > 0 and doc_id is not null")
    equal = full.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    buckets = _buckets(equal)
    sets = _shingled(docs, buckets.select("doc_id").distinct(), words)
    roots = components(_confirmed(_next_pairs(buckets, None, 0), sets, similarity))
    for turn in range(1, ROUNDS):
        found = _confirmed(_next_pairs(buckets, roots, turn), sets, similarity)
        roots = components(found.union(roots.select("node", "root")))
    apart = _meeting(buckets, roots, 0).select("root").distinct()
    roots = components(_confirmed(_between_groups(apart, roots, sets, similarity), sets, similarity).union(roots.select("node", "root")))
    groups = equal.select("digest", F.col("doc_id").alias("node")).join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("component"))
    return sketched.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by runs of four words."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
