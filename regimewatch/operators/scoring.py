"""Distances, nearest centres, limits and anomaly flags.

All scoring is a narrow projection over valid readings with the model's
centres and limits inlined as literals: no join, no shuffle, no Python, so it
runs unchanged inside a streaming micro-batch and scales with the input.

A reading is flagged when its distance to the nearest centre is strictly
greater than ``factor`` times a stored limit.  The limit is the reading's own
cluster limit by default; ``limit_rule="cluster0"`` applies the legacy rule,
which compares every reading with cluster 0's limit.  A missing
limit counts as 0.0, so any non-zero distance is then flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimewatch.functions.columns import all_distances, lookup, nearest, nearest_two
from regimewatch.functions.schemas import READING_KEY
from regimewatch.operators.catalog import DEFAULT_FACTOR, Model

SCORE_COLUMNS = ("cluster", "distance", "threshold", "is_anomaly")


def with_nearest(readings: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster`` and ``distance`` of the nearest centre.

    ``explode`` gives one row for one row.  Spark moves no later filter below
    it, which would work out all distances again for each use in the filter.
    """
    best = F.explode(F.array(nearest(model.centers)))
    return readings.withColumn("_best", best).select(
        "*", F.col("_best.cluster").alias("cluster"), F.col("_best.distance").alias("distance")
    ).drop("_best")


def centroid_distances(readings: DataFrame, model: Model) -> DataFrame:
    """One row per (reading, centre) with the Euclidean distance between them."""
    d = F.explode(all_distances(model.centers)).alias("d")
    return readings.select(*READING_KEY, d).select(*READING_KEY, "d.cluster", "d.distance")


def nearest_centroid(readings: DataFrame, model: Model) -> DataFrame:
    """The nearest centre of each reading and the distance to it."""
    return with_nearest(readings, model).select(*READING_KEY, "cluster", "distance")


def cluster_predict(readings: DataFrame, model: Model) -> DataFrame:
    """The model's cluster for each reading, as a scored record carries it."""
    return with_nearest(readings, model).select(
        *READING_KEY, "machine_id", F.col("cluster").alias("prediction")
    )


def limit_for(model: Model, cluster: Column, limit_rule: str = "own") -> Column:
    """The stored limit a reading is compared with, 0.0 when missing."""
    if limit_rule == "own":
        return lookup(cluster, model.limits, 0.0)
    if limit_rule == "cluster0":
        return F.lit(model.limit(0))
    raise ValueError(f"unknown limit rule {limit_rule!r}")


def threshold_lookup(readings: DataFrame, model: Model) -> DataFrame:
    """Each reading's cluster and its stored limit in ``model``."""
    near = with_nearest(readings, model)
    return near.select(*READING_KEY, "cluster", limit_for(model, F.col("cluster")).alias("threshold"))


def score(readings: DataFrame, model: Model, factor: float = DEFAULT_FACTOR,
          limit_rule: str = "own") -> DataFrame:
    """Keep the input columns and add cluster, distance, threshold and is_anomaly."""
    near = with_nearest(readings, model)
    scored = near.withColumn("threshold", limit_for(model, F.col("cluster"), limit_rule))
    return scored.withColumn("is_anomaly", F.col("distance") > F.lit(float(factor)) * F.col("threshold"))


def anomaly_score(readings: DataFrame, model: Model, factor: float = DEFAULT_FACTOR,
                  limit_rule: str = "own") -> DataFrame:
    """Scored readings with the report columns."""
    return score(readings, model, factor, limit_rule).select(
        *READING_KEY, "kafka_ts", "machine_id", *SCORE_COLUMNS
    )


def either_rule_alerts(readings: DataFrame, model: Model, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Readings that their own cluster's limit or cluster 0's flags, and which of the two does."""
    near = with_nearest(readings, model).select(
        *READING_KEY, "kafka_ts", "machine_id", "cluster", "distance",
        limit_for(model, F.col("cluster")).alias("own_limit"),
        limit_for(model, F.col("cluster"), "cluster0").alias("cluster0_limit"))
    beyond = lambda limit: F.col("distance") > F.lit(float(factor)) * F.col(limit)
    return near.withColumns({"own_rule": beyond("own_limit"), "cluster0_rule": beyond("cluster0_limit")}).where(
        "own_rule or cluster0_rule")


def anomaly_filter(scored: DataFrame) -> DataFrame:
    """Only the flagged rows of scored readings."""
    return scored.where(F.col("is_anomaly"))


def with_model(df: DataFrame, model: Model) -> DataFrame:
    """Stamp rows with the model name and the run that trained it."""
    return df.withColumn("model", F.lit(model.name)).withColumn("run_id", F.lit(model.run_id).cast("string"))


def nearest_center_margin(readings: DataFrame, model: Model) -> DataFrame:
    """The two closest centres of each reading and the gap between them."""
    if model.k < 2:
        raise ValueError(f"model {model.name!r} needs at least two clusters for a margin")
    two = readings.select(*READING_KEY, nearest_two(model.centers).alias("t"))
    first, second = F.col("t")[0], F.col("t")[1]
    return two.select(
        *READING_KEY,
        first["cluster"].alias("first_cluster"), first["distance"].alias("first_distance"),
        second["cluster"].alias("second_cluster"), second["distance"].alias("second_distance"),
        (second["distance"] - first["distance"]).alias("margin"),
    )
