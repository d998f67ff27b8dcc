"""The model catalog: saved centres and limits, keyed by (model, cluster).

A model is two small tables rather than an MLlib object: its centres, one row
per cluster, and its limits, the mean training distance per cluster.  Model
names are compared as exact, case-sensitive text.  A model is loaded once,
checked, and its k rows are brought to the driver so scoring can inline them
as literals; the row count is checked before anything is collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimewatch.functions.schemas import FEATURES

# Upper bound on the clusters of one model that may be brought to the driver.
MAX_CLUSTERS = 10_000

# Alert factor: a reading is flagged beyond 3 times its cluster's mean training distance.
DEFAULT_FACTOR = 3.0


class ModelError(ValueError):
    """A model is unknown, has bad centres, or its tables disagree."""


@dataclass(frozen=True)
class Model:
    """One saved model: its centres and limits by cluster id, and its run id."""

    name: str
    run_id: str | None
    centers: dict[int, tuple[float, ...]]
    limits: dict[int, float] = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.centers)

    def limit(self, cluster: int) -> float:
        """The stored limit of ``cluster``, or 0.0 when the row is missing."""
        return self.limits.get(cluster, 0.0)


def center_ok(center) -> bool:
    """True for a centre of exactly six non-null finite values."""
    return (
        center is not None
        and len(center) == len(FEATURES)
        and all(v is not None and math.isfinite(v) for v in center)
    )


def _center_ok_col(c=None):
    c = F.col("center") if c is None else c
    finite = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return F.coalesce(c.isNotNull() & (F.size(c) == len(FEATURES)) & finite, F.lit(False))


def _bounded_collect(df: DataFrame, what: str, models: int = 1):
    """Collect catalog rows of so many models, each of at most MAX_CLUSTERS clusters."""
    most = MAX_CLUSTERS * models
    rows = df.limit(most + 1).collect()
    if len(rows) > most:
        raise ModelError(f"{what} has more than {most} rows")
    return rows


def load_model(centers: DataFrame, limits: DataFrame | None, name: str,
               check_runs: bool = True) -> Model:
    """Load and check one model by exact name.

    Raises ``ModelError`` for an unknown name, a centre without six non-null
    finite values, or (with ``check_runs``) centre and limit rows that carry
    more than one run_id between them.  Duplicate copies of a row count once.
    """
    return load_models(centers, limits, [name], check_runs)[0]


def load_models(centers: DataFrame, limits: DataFrame | None, names: list[str],
                check_runs: bool = True) -> list[Model]:
    """Load and check several models with one bounded read of each catalog table."""
    wanted = F.col("model").isin(list(names))
    crow = _bounded_collect(centers.where(wanted).select("model", "cluster", "center", "run_id"),
                            f"models {sorted(names)!r}", len(names))
    lrow = [] if limits is None else _bounded_collect(
        limits.where(wanted).select("model", "cluster", "threshold", "run_id"), f"limits of {sorted(names)!r}", len(names))
    found = {name: ([], []) for name in names}
    for side, rows in enumerate((crow, lrow)):
        for r in rows:
            found[r["model"]][side].append(r)
    return [_build(name, *found[name], check_runs) for name in names]


def _build(name: str, crow, lrow, check_runs: bool) -> Model:
    if not crow:
        raise ModelError(f"unknown model {name!r}")
    centres: dict[int, tuple[float, ...]] = {}
    runs = set()
    for r in crow:
        if not center_ok(r["center"]):
            raise ModelError(f"model {name!r} cluster {r['cluster']} has a bad centre")
        if r["cluster"] in centres and centres[r["cluster"]] != tuple(r["center"]):
            raise ModelError(f"model {name!r} has two centres for cluster {r['cluster']}")
        centres[r["cluster"]] = tuple(float(v) for v in r["center"])
        runs.add(r["run_id"])
    lims: dict[int, float] = {}
    for r in lrow:
        lims[r["cluster"]] = float(r["threshold"])
        runs.add(r["run_id"])
    if check_runs and len(runs) != 1:
        raise ModelError(f"model {name!r} mixes training runs {sorted(map(str, runs))}")
    run_id = next(iter(runs)) if len(runs) == 1 else None
    return Model(name, run_id, centres, lims)


def center_catalog(centers: DataFrame) -> DataFrame:
    """Every model's centres with their size and whether the model can score."""
    rows = centers.select("model", "cluster", "run_id", "center").dropDuplicates(["model", "cluster"])
    per_model = Window.partitionBy("model")
    return rows.select(
        "model", "cluster", "run_id", "center",
        F.size("center").alias("dims"),
        F.min(_center_ok_col()).over(per_model).alias("valid"),
    )


def limit_catalog(limits: DataFrame) -> DataFrame:
    """Every model's own limits; a missing cluster stays absent."""
    return limits.select("model", "cluster", "run_id", "threshold").dropDuplicates(["model", "cluster"])


def consistency_check(centers: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per model name: counts of bad, missing and orphan rows, and usability."""
    c = centers.select("model", "cluster", "run_id", _center_ok_col().alias("ok")).dropDuplicates(["model", "cluster"])
    lim = limits.select("model", "cluster", "run_id").dropDuplicates(["model", "cluster"])
    both = (
        c.withColumn("in_c", F.lit(True)).alias("c")
        .join(lim.withColumn("in_l", F.lit(True)).alias("l"), ["model", "cluster"], "full_outer")
    )
    runs = (
        c.select("model", "run_id").unionByName(lim.select("model", "run_id"))
        .groupBy("model").agg(F.count_distinct("run_id").alias("runs"))
    )
    per_model = both.groupBy("model").agg(
        F.count("in_c").cast("int").alias("centers"),
        F.count("in_l").cast("int").alias("limits"),
        F.sum(F.when(F.col("in_c") & ~F.col("ok"), 1).otherwise(0)).cast("int").alias("bad_centers"),
        F.sum(F.when(F.col("in_c") & F.col("in_l").isNull(), 1).otherwise(0)).cast("int").alias("missing_limits"),
        F.sum(F.when(F.col("in_l") & F.col("in_c").isNull(), 1).otherwise(0)).cast("int").alias("orphan_limits"),
    )
    out = per_model.join(runs, "model", "left").withColumn("run_match", F.coalesce(F.col("runs") == 1, F.lit(False)))
    return out.select(
        "model", "centers", "limits", "bad_centers", "missing_limits", "orphan_limits", "run_match",
        ((F.col("centers") > 0) & (F.col("bad_centers") == 0) & F.col("run_match")).alias("usable"),
    )


def usable_models(centers: DataFrame, limits: DataFrame) -> list[Model]:
    """Load every model the consistency check marks usable, ordered by name."""
    names = [r["model"] for r in _bounded_collect(
        consistency_check(centers, limits).where("usable").select("model"), "model catalog")]
    return load_models(centers, limits, sorted(names))


def valid_center_models(centers: DataFrame) -> list[Model]:
    """Load every model whose centres are all valid, ignoring limits and runs."""
    names = [r["model"] for r in _bounded_collect(
        center_catalog(centers).where("valid").select("model").distinct(), "model catalog")]
    return load_models(centers, None, sorted(names), check_runs=False)


# Consistency of the saved catalog, stated directly over the two tables.
CATALOG_CONSISTENCY_SQL = """
WITH c AS (
  SELECT DISTINCT model, cluster, run_id,
         coalesce(len(center) = 6 AND list_bool_and(list_transform(center, lambda v: v IS NOT NULL AND isfinite(v))), false) AS ok
  FROM regime_centers),
l AS (SELECT DISTINCT model, cluster, run_id FROM regime_limits),
names AS (SELECT model FROM c UNION SELECT model FROM l),
runs AS (SELECT model, count(DISTINCT run_id) AS runs FROM (SELECT model, run_id FROM c UNION ALL SELECT model, run_id FROM l) GROUP BY model)
SELECT n.model,
  CAST((SELECT count(*) FROM c WHERE c.model = n.model) AS INTEGER) AS centers,
  CAST((SELECT count(*) FROM l WHERE l.model = n.model) AS INTEGER) AS limits,
  CAST((SELECT count(*) FROM c WHERE c.model = n.model AND NOT ok) AS INTEGER) AS bad_centers,
  CAST((SELECT count(*) FROM c WHERE c.model = n.model AND NOT EXISTS (SELECT 1 FROM l WHERE l.model = c.model AND l.cluster = c.cluster)) AS INTEGER) AS missing_limits,
  CAST((SELECT count(*) FROM l WHERE l.model = n.model AND NOT EXISTS (SELECT 1 FROM c WHERE c.model = l.model AND c.cluster = l.cluster)) AS INTEGER) AS orphan_limits,
  coalesce(r.runs = 1, false) AS run_match,
  (SELECT count(*) FROM c WHERE c.model = n.model) > 0
    AND (SELECT count(*) FROM c WHERE c.model = n.model AND NOT ok) = 0
    AND coalesce(r.runs = 1, false) AS usable
FROM names n LEFT JOIN runs r USING (model)
"""

# Every model's centres with their size and validity.
CENTER_CATALOG_SQL = """
WITH c AS (SELECT DISTINCT ON (model, cluster) model, cluster, run_id, center FROM regime_centers),
v AS (SELECT model, bool_and(coalesce(len(center) = 6 AND list_bool_and(list_transform(center, lambda x: x IS NOT NULL AND isfinite(x))), false)) AS valid
      FROM c GROUP BY model)
SELECT c.model, c.cluster, c.run_id, c.center, CAST(len(c.center) AS INTEGER) AS dims, v.valid
FROM c JOIN v USING (model)
"""

# Every model's own limits, one row per (model, cluster).
LIMIT_CATALOG_SQL = """
SELECT DISTINCT ON (model, cluster) model, cluster, run_id, threshold FROM regime_limits
"""
