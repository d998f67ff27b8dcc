"""Aggregate reports over scored readings, raw records and Pi readings.

Every report groups with built-in aggregates, which Spark computes partially
on each task before the shuffle, so a machine sending a third of all records
still leaves at most one partial row per task.  Shares of a total use a
scalar subquery rather than a cross join or an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimewatch.functions.columns import all_finite, invalid_reason, is_finite
from regimewatch.functions.columns import nearest as nearest_expr
from regimewatch.functions.schemas import FEATURES, PI_COLUMNS, READING_KEY
from regimewatch.functions.time import utc_day, utc_hour
from regimewatch.operators.catalog import Model
from regimewatch.operators.scoring import limit_for
from regimewatch.session import checkpoint_root

# Candidate alert factors compared by the factor sweep.
SWEEP_FACTORS = (1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


# ---------------------------------------------------------------- scored rows

def machine_anomaly_rates(scored: DataFrame) -> DataFrame:
    """Per machine: scored readings, flagged readings and the flagged share."""
    per = scored.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"), _count_if(F.col("is_anomaly")).alias("anomalies"))
    return per.withColumn("anomaly_rate", F.col("anomalies") / F.col("readings"))


def top_anomalous_machines(rates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` machines with most flags; ties rank the smaller id first."""
    order = [F.col("anomalies").desc(), F.col("machine_id").asc()]
    top = rates.where(F.col("anomalies") > 0).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "machine_id", "anomalies", "readings", "anomaly_rate")


def top_farthest_readings(scored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` readings farthest from their nearest centre."""
    order = [F.col("distance").desc(), *[F.col(k).asc() for k in READING_KEY]]
    top = scored.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *READING_KEY, "machine_id", "cluster", "distance", "threshold", "is_anomaly")


def cluster_daily_occupancy(scored: DataFrame) -> DataFrame:
    """Readings, flags and mean distance per UTC day of creation and cluster."""
    return scored.groupBy(utc_day(F.col("kafka_ts")).alias("day"), "cluster").agg(
        F.count(F.lit(1)).alias("readings"),
        _count_if(F.col("is_anomaly")).alias("anomalies"),
        F.avg("distance").alias("mean_distance"))


def threshold_drift(nearest: DataFrame, model: Model) -> DataFrame:
    """Live mean distance per cluster against the stored limit."""
    spark = nearest.sparkSession
    clusters = spark.createDataFrame([(int(c),) for c in sorted(model.centers)], "cluster int")
    live = nearest.groupBy("cluster").agg(F.count(F.lit(1)).alias("readings"), F.avg("distance").alias("live_mean"))
    stored = {c: t for c, t in model.limits.items()}
    out = clusters.join(live, "cluster", "left").select(
        "cluster", F.coalesce("readings", F.lit(0)).alias("readings"), "live_mean",
        _nullable_lookup(F.col("cluster"), stored).alias("stored"))
    return out.withColumn("ratio", F.when(F.col("stored") != 0, F.col("live_mean") / F.col("stored")))


def _nullable_lookup(key, table):
    expr = F.lit(None).cast("double")
    for k, v in sorted(table.items()):
        expr = F.when(key == F.lit(int(k)), F.lit(float(v))).otherwise(expr)
    return expr


def threshold_factor_sweep(nearest: DataFrame, model: Model,
                           factors: Sequence[float] = SWEEP_FACTORS) -> DataFrame:
    """Flag counts per candidate factor under both limit rules, in one pass."""
    own = limit_for(model, F.col("cluster"), "own")
    zero = limit_for(model, F.col("cluster"), "cluster0")
    aggs = []
    for i, f in enumerate(factors):
        aggs.append(_count_if(F.col("distance") > F.lit(float(f)) * own).alias(f"f{i}__own_cluster"))
        aggs.append(_count_if(F.col("distance") > F.lit(float(f)) * zero).alias(f"f{i}__cluster0"))
    wide = nearest.agg(*aggs)
    structs = [
        F.struct(F.lit(float(f)).alias("factor"), F.col(f"f{i}__own_cluster").alias("own_cluster"),
                 F.col(f"f{i}__cluster0").alias("cluster0"))
        for i, f in enumerate(factors)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def regime_mix_by_machine(predicted: DataFrame, cluster_col: str = "prediction") -> DataFrame:
    """Share of each machine's readings in each cluster."""
    per = predicted.where(F.col("machine_id").isNotNull()).groupBy(
        "machine_id", F.col(cluster_col).alias("cluster")).agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("machine_id"))
    return per.withColumn("share", F.col("readings") / total)


def distance_histogram(nearest: DataFrame, width: float = 10.0) -> DataFrame:
    """Readings per cluster in fixed-width distance bins."""
    b = F.floor(F.col("distance") / F.lit(float(width))).cast("bigint")
    per = nearest.groupBy("cluster", b.alias("bin")).agg(F.count(F.lit(1)).alias("readings"))
    return per.select("cluster", "bin", (F.col("bin") * F.lit(float(width))).alias("bin_start"), "readings")


def approx_distance_quantiles(nearest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of distance per cluster.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    it never gathers a cluster's distances in one place; with the default
    accuracy the rank error stays below 1/10,000 of the count.
    """
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    per = nearest.groupBy("cluster").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return per.select("cluster", "readings", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def model_assignment_crosstab(readings: DataFrame, model_a: Model, model_b: Model) -> DataFrame:
    """Readings per pair of clusters that two models assign."""
    return readings.groupBy(
        nearest_expr(model_a.centers)["cluster"].alias("cluster_a"),
        nearest_expr(model_b.centers)["cluster"].alias("cluster_b"),
    ).agg(F.count(F.lit(1)).alias("readings"))


# --------------------------------------------------------- readings, records

def plc_hourly_profile(valid: DataFrame) -> DataFrame:
    """Hourly mean of each measurement per machine (UTC hour of creation)."""
    return valid.where(F.col("machine_id").isNotNull()).groupBy(
        "machine_id", utc_hour(F.col("kafka_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(f).alias(f) for f in FEATURES])


def approx_active_machines(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct machines per UTC day, from a HyperLogLog++ sketch."""
    per = valid.where(F.col("machine_id").isNotNull()).groupBy(utc_day(F.col("kafka_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("machine_id", rsd).alias("machines"))
    return per.select("day", "readings", F.least("machines", "readings").alias("machines"))


def feature_profile(valid: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__stddev"),
                 F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    wide = valid.agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("feature"), F.col("n").alias("readings"),
                 *[F.col(f"{f}__{s}").alias(s) for s in ("mean", "stddev", "min", "max")])
        for f in FEATURES
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# Outcomes of decoding one PLC record, in report order.
DECODE_OUTCOMES = ("no_message", "valid", "no_measurements", "missing_measurement", "non_finite")


def decode_outcome_summary(flat_outer: DataFrame) -> DataFrame:
    """Messages per decode outcome; a record that decodes to nothing is ``no_message``.

    ``flat_outer`` holds one row per decoded message plus one row with a null
    ``msg_index`` for each record that gave none, each record once.
    """
    outcome = F.when(F.col("msg_index").isNull(), F.lit("no_message")).otherwise(
        F.coalesce(invalid_reason(), F.lit("valid")))
    wide = flat_outer.agg(*[_count_if(outcome == F.lit(o)).alias(o) for o in DECODE_OUTCOMES])
    structs = [F.struct(F.lit(o).alias("outcome"), F.col(o).alias("messages")) for o in DECODE_OUTCOMES]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def key_payload_mismatch(decoded: DataFrame) -> DataFrame:
    """Keyed messages whose key is not the payload's machine id in decimal."""
    checked = decoded.where(
        F.col("msg_key").isNotNull() & F.col("value").isNotNull() & F.col("machine_id").isNotNull())
    return checked.where(F.col("msg_key") != F.col("machine_id").cast("string")).select(
        *READING_KEY, "msg_key", "machine_id")


def machine_message_volume(decoded: DataFrame) -> DataFrame:
    """Messages and valid readings per machine, with each machine's traffic share."""
    ok = decoded.where(F.col("value").isNotNull() & F.col("machine_id").isNotNull())
    flat = ok.select("machine_id", *[F.col("value").getField(f).alias(f) for f in FEATURES])
    per = flat.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("messages"), _count_if(all_finite()).alias("valid_readings"))
    # One row per machine: materialize it once so the total does not decode the records again.
    checkpoint_root(per.sparkSession)
    per = per.checkpoint(eager=True)
    total = per.select(F.sum("messages")).scalar()
    return per.withColumn("share", F.col("messages") / total)


# ------------------------------------------------------------------ Pi rows

def pi_hourly_conditions(pi: DataFrame) -> DataFrame:
    """Hourly message count, mean and peak temperature and mean humidity."""
    t = F.when(is_finite(F.col("temperature")), F.col("temperature"))
    h = F.when(is_finite(F.col("humidity")), F.col("humidity"))
    return pi.groupBy(utc_hour(F.col("kafka_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg(t).alias("mean_temperature"),
        F.max(t).alias("max_temperature"), F.avg(h).alias("mean_humidity"))


def pi_detection_counts(pi: DataFrame) -> DataFrame:
    """Daily vibration, carbon-monoxide and joint detections."""
    v = F.col("vibration_detected") == 1.0
    c = F.col("carbon_monoxide_detected") == 1.0
    return pi.groupBy(utc_day(F.col("kafka_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), _count_if(v).alias("vibration_events"),
        _count_if(c).alias("co_events"), _count_if(v & c).alias("both_events"))


def pi_field_quality(pi: DataFrame) -> DataFrame:
    """Null, non-finite and off-scale counts per Pi field."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in PI_COLUMNS:
        c = F.col(f)
        nonfinite = c.isNotNull() & ~is_finite(c)
        off = (is_finite(c) & ~c.isin(0.0, 1.0)) if f.endswith("_detected") else F.lit(False)
        aggs += [_count_if(c.isNull()).alias(f"{f}__nulls"), _count_if(nonfinite).alias(f"{f}__non_finite"),
                 _count_if(off).alias(f"{f}__off_scale")]
    wide = pi.agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("field"), F.col("n").alias("messages"),
                 *[F.col(f"{f}__{s}").alias(s) for s in ("nulls", "non_finite", "off_scale")])
        for f in PI_COLUMNS
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
