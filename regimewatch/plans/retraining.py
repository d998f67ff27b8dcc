"""Replacing a model once live readings have drifted from its limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimewatch.operators import clustering, reports, scoring, training
from regimewatch.operators.catalog import load_model
from regimewatch.operators.readings import feature_extract
from regimewatch.plans.history import catalog_copy
from regimewatch.plans.tables import DEFAULT_MODEL, SensorTables
from regimewatch.sources.tables import read_catalog

#: A cluster has drifted when its live mean distance is more than this many times its stored limit.
DRIFT_BOUND = 1.1


def retrain_if_drifted(spark: SparkSession, live: DataFrame, name: str, centers_path: str, limits_path: str,
                       bound: float = DRIFT_BOUND) -> DataFrame:
    """Fit the model again on the live readings if any of its clusters has drifted; return it as it now stands.

    The new run has as many clusters as the old one.  It is saved beside the
    old one and counts from the next load on, so a running stream keeps the
    model it started with.  Returns model, run_id, cluster, center, threshold
    (null if missing), and whether the model was retrained.
    """
    old = load_model(*read_catalog(spark, centers_path, limits_path), name)
    drift = reports.threshold_drift(scoring.nearest_centroid(live, old), old).collect()  # one row per cluster
    drifted = any(r.ratio is not None and r.ratio > bound for r in drift)  # a NaN is never greater
    if drifted:
        fit = clustering.fit_kmeans(live, old.k)
        training.save_model(spark, training.trained_model(live, name, fit.centers)[0], centers_path, limits_path)
    now = load_model(*read_catalog(spark, centers_path, limits_path), name) if drifted else old
    rows = [(name, now.run_id, c, list(center), now.limits.get(c), drifted) for c, center in sorted(now.centers.items())]
    return spark.createDataFrame(
        rows, "model string, run_id string, cluster int, center array<double>, threshold double, retrained boolean")


def retrain_on_drift(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, bound: float = DRIFT_BOUND) -> DataFrame:
    """Retrain a saved model on all live readings if they have drifted, in a working copy of the catalog."""
    t = SensorTables(spark, root)
    return retrain_if_drifted(spark, feature_extract(t.plc_messages()), model, *catalog_copy(spark, t), bound)
