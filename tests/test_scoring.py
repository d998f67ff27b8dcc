"""Distances, nearest centres, limits and flags against hand-computed cases and brute force."""

import math

import oracle
import pytest
from pyspark.sql import functions as F

from regimewatch.functions.schemas import FEATURES
from regimewatch.operators import readings, scoring
from regimewatch.operators.catalog import Model, ModelError
from regimewatch.plans import live
from regimewatch.plans.tables import SensorTables

C0 = (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
C1 = (100.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def points(spark, pts):
    rows = [(0, i, 0, None, 1, float(h), float(s), 0.0, 0.0, 0.0, 0.0) for i, (h, s) in enumerate(pts)]
    schema = ("kafka_partition int, kafka_offset bigint, msg_index int, kafka_ts timestamp, machine_id bigint, "
              + ", ".join(f"{f} double" for f in FEATURES))
    return spark.createDataFrame(rows, schema)


def test_filtering_flags_works_out_each_distance_once(spark, tmp_path, capsys):
    points(spark, [(0, 0), (3, 4)]).write.parquet(f"{tmp_path}/readings")
    model = Model("m", "r", {0: C0, 1: C1}, {0: 1.0, 1: 5.0})
    flagged = scoring.anomaly_filter(scoring.anomaly_score(spark.read.parquet(f"{tmp_path}/readings"), model))
    flagged.explain()
    assert capsys.readouterr().out.count("SQRT(") == len(model.centers)
    assert [r.distance for r in flagged.collect()] == [5.0]


def test_many_centres_use_the_array_form(spark):
    centres = {k: (float(k) * 10, 0.0, 0.0, 0.0, 0.0, 0.0) for k in range(40)}
    model = Model("big", "r", centres, {})
    got = scoring.nearest_centroid(points(spark, [(5, 0), (123, 0), (-3, 4)]), model).orderBy("kafka_offset").collect()
    assert [(r.cluster, r.distance) for r in got] == [(0, 5.0), (12, 3.0), (0, 5.0)]


@pytest.fixture(scope="module")
def tables(spark, small):
    return SensorTables(spark, small)


def test_model_rules(tables):
    with pytest.raises(ModelError):
        tables.model("no_such_model")
    with pytest.raises(ModelError):
        tables.model("plc_legacy")
    with pytest.raises(ModelError):
        tables.model("plc_regimes_k2")
    with pytest.raises(ModelError):
        tables.model("PLC_REGIMES_K3")
    assert tables.model("7").k == 2 and tables.model("007").k == 3
    k4 = tables.model("plc_regimes_k4")
    assert k4.limit(0) == 0.0 and 0 not in k4.limits


def test_scores_match_brute_force(spark, small, tables):
    model = tables.model("plc_regimes_k3")
    got = {(r.kafka_partition, r.kafka_offset, r.msg_index): r for r in live.anomaly_score(spark, small).collect()}
    expected = {}
    for r in readings.valid_readings(tables.plc_messages()).collect():
        x = tuple(r[f] for f in FEATURES)
        d, k = oracle.nearest(x, model.centers)
        expected[(r.kafka_partition, r.kafka_offset, r.msg_index)] = (k, d, d > 3 * model.limit(k))
    assert got.keys() == expected.keys()
    for key, (k, d, flag) in expected.items():
        row = got[key]
        assert row.cluster == k and math.isclose(row.distance, d, rel_tol=1e-12) and row.is_anomaly == flag
        assert row.threshold == model.limit(k)


def test_all_distances_and_margin(spark, small, tables):
    model = tables.model("plc_regimes_k3")
    dist = live.centroid_distances(spark, small)
    near = live.nearest_centroid(spark, small)
    assert dist.count() == 3 * near.count()
    best = dist.groupBy("kafka_partition", "kafka_offset", "msg_index").agg(F.min("distance").alias("m"))
    joined = best.join(near, ["kafka_partition", "kafka_offset", "msg_index"])
    assert joined.where(F.col("m") != F.col("distance")).count() == 0
    margin = live.nearest_center_margin(spark, small)
    assert margin.where((F.col("margin") < 0) | (F.col("first_cluster") == F.col("second_cluster"))).count() == 0
    pred = live.cluster_predict(spark, small).join(near, ["kafka_partition", "kafka_offset", "msg_index"])
    assert pred.where(F.col("prediction") != F.col("cluster")).count() == 0
    assert model.k == 3


def test_factor_never_adds_flags(spark, small, tables):
    model = tables.model("plc_regimes_k3")
    valid = readings.valid_readings(tables.plc_messages())
    counts = [scoring.anomaly_filter(scoring.anomaly_score(valid, model, f)).count() for f in (1.0, 2.0, 3.0, 6.0)]
    assert counts == sorted(counts, reverse=True)
    sweep = {r.factor: (r.own_cluster, r.cluster0) for r in live.threshold_factor_sweep(spark, small).collect()}
    assert sweep[3.0][0] == live.anomaly_filter(spark, small).count()
    assert sweep[3.0][1] == live.anomaly_score_cluster0(spark, small).where("is_anomaly").count()


def test_scoring_plan_has_no_shuffle_or_python(spark, small, tables):
    from regimewatch.sources.tables import read_topic_table

    model = tables.model("plc_regimes_k3")
    valid = readings.valid_readings(read_topic_table(spark, f"{small}/plc_messages.parquet"), dedupe=False)
    plan = scoring.anomaly_score(valid, model)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "BatchEval" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = live.feature_extract(spark, small)._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "payload" in schema and "msg_key" not in schema and "topic" not in schema


def test_prediction_agrees_with_mllib(spark, small, tables):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = readings.valid_readings(tables.plc_messages())
    vec = feats.withColumn("features", array_to_vector(F.array(*FEATURES)))
    mllib = KMeans(k=3, seed=7, featuresCol="features").fit(vec)
    model = Model("mllib", "r", {i: tuple(float(v) for v in c) for i, c in enumerate(mllib.clusterCenters())}, {})
    theirs = mllib.transform(vec).select("kafka_partition", "kafka_offset", "msg_index", "prediction")
    ours = scoring.cluster_predict(feats, model).withColumnRenamed("prediction", "ours")
    joined = theirs.join(ours, ["kafka_partition", "kafka_offset", "msg_index"])
    assert joined.count() == feats.count()
    assert joined.where(F.col("prediction") != F.col("ours")).count() == 0
