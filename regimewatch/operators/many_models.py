"""Compare many saved models over the same readings.

Models are rows of one matrix of centres, so a catalog of thousands is no larger
a plan than one of two.  Each task adds up its readings for every model, and
only these sums are shuffled: one row per task and model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimewatch.functions.schemas import FEATURES
from regimewatch.operators.catalog import DEFAULT_FACTOR, Model

#: Distances held at once.
CELLS = 1 << 21
SUMS = ("anomalies", "anomalies_cluster0", "cost", "distance")


def _sums(readings: DataFrame, models: Sequence[Model], factor: float) -> DataFrame:
    """Per model: its place in ``models``, the readings, and SUMS over them; no row without readings."""
    centers = np.array([m.centers[c] for m in models for c in sorted(m.centers)])
    own = factor * np.array([m.limit(c) for m in models for c in sorted(m.centers)])
    first = factor * np.array([m.limit(0) for m in models])
    starts = np.cumsum([0, *(m.k for m in models[:-1])])
    sizes = [m.k for m in models]
    shared = readings.sparkSession.sparkContext.broadcast((centers, own, first))  # the catalog bounds its size when it is loaded

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centers, own, first = shared.value
        n, sums = 0, np.zeros((len(SUMS), len(sizes)))
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            n += len(rows)
            for part in np.array_split(rows, len(rows) * len(centers) // CELLS + 1):
                square = np.zeros((len(part), len(centers)))
                for k in range(len(FEATURES)):
                    square += (part[:, k, None] - centers[:, k]) ** 2
                distance = np.sqrt(square)
                best = np.minimum.reduceat(distance, starts, 1)
                # Of equally near centres, the first counts.
                at = np.where(distance == np.repeat(best, sizes, 1), np.arange(len(centers)), len(centers))
                limit = own[np.minimum.reduceat(at, starts, 1)] if len(part) else best
                sums += [(best > limit).sum(0), (best > first).sum(0), (best * best).sum(0), best.sum(0)]
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), pa.array([n] * len(sizes)), *map(pa.array, sums)], ["at", "readings", *SUMS])

    return readings.select(*FEATURES).mapInArrow(add, "at long, readings long, " + ", ".join(f"{c} double" for c in SUMS)).groupBy("at").agg(
        F.sum("readings").alias("readings"), *(F.sum(c).alias(c) for c in SUMS))


def _compared(readings: DataFrame, models: Sequence[Model], factor: float) -> DataFrame:
    """The models, as rows of (at, model, run_id, clusters), with their sums."""
    names = readings.sparkSession.createDataFrame([(i, m.name, m.run_id, m.k) for i, m in enumerate(models)], "at long, model string, run_id string, clusters int")
    found = names.join(_sums(readings, models, factor), "at", "left") if models else names.selectExpr(
        "*", "0L readings", *(f"0D {c}" for c in SUMS))
    return found.withColumn("readings", F.coalesce("readings", F.lit(0)))


def score_counts(readings: DataFrame, models: Sequence[Model], factor: float = DEFAULT_FACTOR) -> DataFrame:
    """How many readings every model flags, by each cluster's own limit and by that of cluster 0."""
    count = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c)
    return _compared(readings, models, factor).select(
        "model", "run_id", "readings", count("anomalies"), count("anomalies_cluster0"))


def clustering_cost(readings: DataFrame, models: Sequence[Model]) -> DataFrame:
    """The summed squared distance, and the mean distance, of the readings to each model's nearest centres."""
    return _compared(readings, models, DEFAULT_FACTOR).select(
        "model", "clusters", "readings", F.coalesce("cost", F.lit(0.0)).alias("cost"),
        (F.col("distance") / F.nullif(F.col("readings"), F.lit(0))).alias("mean_distance"))
