"""Jobs over the saved model catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimewatch.operators import catalog as cat
from regimewatch.operators.catalog import CATALOG_CONSISTENCY_SQL, CENTER_CATALOG_SQL, LIMIT_CATALOG_SQL
from regimewatch.plans.tables import SensorTables

__all__ = ["CATALOG_CONSISTENCY_SQL", "CENTER_CATALOG_SQL", "LIMIT_CATALOG_SQL",
           "regime_center_catalog", "regime_limit_catalog", "catalog_consistency_check"]


def regime_center_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model's centres, with size and whether the model can score."""
    return cat.center_catalog(SensorTables(spark, root).centers())


def regime_limit_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model's own per-cluster limits."""
    return cat.limit_catalog(SensorTables(spark, root).limits())


def catalog_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Per model: bad centres, missing and orphan limits, run agreement, usability."""
    t = SensorTables(spark, root)
    return cat.consistency_check(t.centers(), t.limits())
