"""Toxicity by a chain of linear classifiers.

Each category has a logistic model over hashed character n-grams.  Categories
are predicted in order, and each later model also sees the probabilities of
the earlier ones.  In training these are out-of-fold predictions, so a model
never learns from probabilities that were fitted to the same rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import read_table

#: Bytes of an n-gram, number of hashed features, bytes handled at once.
GRAM, FEATURES, CHUNK = 6, 1 << 18, 1 << 20
#: At most so many labelled documents are fitted; the choice follows a hash of doc_id.
TRAINING_ROWS = 5_000
#: Probability of toxicity at which a document is rejected.
REJECT = 0.5
FOLDS, STEPS, RATE, RIDGE = 3, 80, 0.1, 1e-5
#: N-grams take part if the logarithms of their shares in the two classes differ by this much.
TELLING = 0.7


def features(text: str) -> Iterator[np.ndarray]:
    """The hashed n-grams of a text in lower case, in chunks; words at the ends count as bounded by spaces."""
    data = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(1, len(data) - GRAM + 1), CHUNK):
        part = data[start:start + CHUNK + GRAM - 1].astype(np.uint64)
        grams = np.zeros(max(0, len(part) - GRAM + 1), np.uint64)
        for k in range(GRAM):
            grams = (grams << np.uint64(8)) | part[k:k + len(grams)]
        yield ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Rows:
    """Sparse rows: the n-gram shares of documents, one after the other."""

    index: np.ndarray
    share: np.ndarray
    row: np.ndarray
    n: int

    def take(self, mask: np.ndarray) -> Rows:
        keep = mask[self.row]
        return Rows(self.index[keep], self.share[keep], (np.cumsum(mask, dtype=np.int32) - 1)[self.row[keep]], int(mask.sum()))

    def where(self, keep: np.ndarray) -> Rows:
        return Rows(self.index[keep], self.share[keep], self.row[keep], self.n)

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.share * w[self.index], self.n)


def fit_logistic(x: Rows, extra: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the n-grams and of (intercept, earlier categories), by Adam on the whole sample.

    N-grams are scaled by how far their share differs between the classes, so
    telling ones move first; those that hardly differ are left out.
    """
    bins = lambda mask: np.bincount(x.index, x.share * mask[x.row], FEATURES) / max(1, mask.sum())
    floor = 1e-5
    scale = np.log((bins(y == 1) + floor) / (bins(y == 0) + floor))
    scale = np.where(np.abs(scale) >= TELLING, scale, 0.0) * 100
    x = x.where(scale[x.index] != 0)
    extra = np.column_stack([np.ones(x.n), extra])
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    w, v = np.zeros(FEATURES), np.r_[np.log(rate / (1 - rate)), np.zeros(extra.shape[1] - 1)]
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(v), np.zeros_like(v)]
    for step in range(1, STEPS + 1):
        error = (_sigmoid(x.dot(w * scale) + extra @ v) - y) / max(1, x.n)
        grads = (np.bincount(x.index, x.share * error[x.row], FEATURES) * scale + RIDGE * w, extra.T @ error)
        for k, (p, g) in enumerate(zip((w, v), grads)):
            m, s = state[2 * k], state[2 * k + 1]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-9)
    return w * scale, v


@dataclass(frozen=True)
class Chain:
    """Fitted chain: n-gram weights (features x categories) and each category's (intercept, earlier categories)."""

    categories: tuple[str, ...]
    weights: np.ndarray
    links: tuple[np.ndarray, ...]

    def predict(self, text: str) -> list[float]:
        """The probability of each category; an empty text is judged by its bounds alone."""
        total, n = np.zeros(len(self.categories)), 0
        for grams in features(text):
            total += self.weights[grams].sum(0, dtype=np.float64)
            n += len(grams)
        found: list[float] = []
        for score, link in zip(total / max(1, n), self.links):
            found.append(float(_sigmoid(score + link @ np.r_[1.0, found])))
        return found


def _counted(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int) -> DataFrame:
    """The n-gram shares and labels of a bounded sample of labelled documents.

    The sample is chosen by id alone, and then picked out of the texts where they are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                index, n = np.unique(np.concatenate([*features(text.as_py() or "")]), return_counts=True)
                out.append((index.astype(np.int32).tobytes(), (n / max(1, n.sum())).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.binary()),
                 batch.column("labels")], ["doc_id", "index", "share", "labels"])

    known = labels.dropna(subset=["doc_id", *categories]).select(
        F.col("doc_id").cast("long"), F.array(*(F.col(c).cast("double") for c in categories)).alias("labels"))
    ids = docs.select(F.col("doc_id").cast("long")).distinct()
    chosen = known.join(ids, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "labels").limit(rows)
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        count, "doc_id long, index binary, share binary, labels array<double>").dropDuplicates(["doc_id"])


def _fit(x: Rows, y: np.ndarray, categories: Sequence[str]) -> Chain:
    fold, earlier, weights, links = np.arange(x.n) % FOLDS, np.zeros((x.n, 0)), [], []
    for k in range(len(categories)):
        w, v = fit_logistic(x, earlier, y[:, k])
        weights.append(w.astype(np.float32))
        links.append(v)
        if k + 1 < len(categories):
            unseen = np.zeros(x.n)
            for f in range(FOLDS):
                w, v = fit_logistic(x.take(fold != f), earlier[fold != f], y[fold != f, k])
                held = fold == f
                unseen[held] = _sigmoid(x.take(held).dot(w) + v[0] + earlier[held] @ v[1:])
            earlier = np.column_stack([earlier, unseen])
    return Chain(tuple(categories), np.column_stack(weights), tuple(links))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = TRAINING_ROWS) -> Chain:
    """Fit the chain on the texts of (doc_id, text) and the labels of (doc_id, one 0/1 column per category).

    At most ``rows`` documents are fitted, in one task, which that bound keeps
    small.  Labels with a null are left out.  Without any labelled document
    there is nothing to learn from, and every probability is next to 0.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, share, labels = [], [], []
        for batch in batches:
            index += [np.frombuffer(i.as_py(), np.int32) for i in batch.column("index")]
            share += [np.frombuffer(s.as_py(), np.float32) for s in batch.column("share")]
            labels += batch.column("labels").to_pylist()
        if index:
            row = np.repeat(np.arange(len(index), dtype=np.int32), [len(i) for i in index])
            x, n = Rows(np.concatenate(index), np.concatenate(share), row, len(index)), len(index)
            del index, share, row
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_fit(x, np.array(labels).reshape(n, -1), categories))])], ["chain"])

    counted = _counted(docs, labels, categories, rows).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = counted.mapInArrow(learn, "chain binary").collect()
    if found:
        return pickle.loads(found[0].chain)
    never = [np.r_[-np.inf, np.zeros(k)] for k in range(len(categories))]
    return Chain(tuple(categories), np.zeros((FEATURES, len(categories)), np.float32), tuple(never))


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """(doc_id, one probability per category) for every row of (doc_id, text); null counts as empty."""
    names = [f"p_{c}" for c in chain.categories]
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # FEATURES x categories floats

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shared.value.predict(t.as_py() or "") for t in batch.column("text")]).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in found.T)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, ", ".join(["doc_id long", *(f"{n} double" for n in names)]))


def without(docs: DataFrame, chain: Chain, category: str) -> DataFrame:
    """The rows of ``docs``, all columns, whose text does not fall into the category."""
    shared, at = docs.sparkSession.sparkContext.broadcast(chain), chain.categories.index(category)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.predict(t.as_py() or "")[at] < REJECT for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels ``junk`` (of low quality) and ``toxic`` by doc_id."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic").alias("toxic"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of being junk and toxic, and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_chain(docs, read_labels(spark, data_dir), ("junk", "toxic"))
    return score(docs, chain).withColumn("toxic", F.col("p_toxic") >= REJECT)
