"""Reports over live and historical readings against plain Python."""

import math
from collections import Counter

import oracle
import pytest

from regimewatch.functions.schemas import FEATURES, READING_KEY
from regimewatch.operators import many_models
from regimewatch.operators.catalog import Model
from regimewatch.plans import live
from regimewatch.plans.tables import SensorTables


@pytest.fixture(scope="module")
def tables(spark, small):
    return SensorTables(spark, small)


@pytest.fixture(scope="module")
def readings(spark, small):
    """{key: (machine_id, kafka_ts, measurements)} of the valid live readings."""
    return {tuple(r[c] for c in READING_KEY): (r.machine_id, r.kafka_ts, tuple(r[f] for f in FEATURES))
            for r in live.plc_flatten(spark, small).collect() if all(oracle.finite(r[f]) for f in FEATURES)}


def key(r):
    return tuple(r[c] for c in READING_KEY)


def test_feature_vector_keeps_the_model_order(spark, small, readings):
    assert {key(r): tuple(r.features) for r in live.feature_vector(spark, small).collect()} == {k: v[2] for k, v in readings.items()}


def test_threshold_lookup(spark, small, tables, readings):
    for name in ("plc_regimes_k3", "plc_regimes_k4"):  # the second lacks a limit
        model = tables.model(name)
        want = {k: oracle.nearest(v[2], model.centers)[1] for k, v in readings.items()}
        found = {key(r): (r.cluster, r.threshold) for r in live.threshold_lookup(spark, small, name).collect()}
        assert found == {k: (c, model.limits.get(c, 0.0)) for k, c in want.items()}


def test_hourly_profile(spark, small, readings):
    hours = {}
    for machine, ts, values in readings.values():
        hours.setdefault((machine, ts.replace(minute=0, second=0, microsecond=0)), []).append(values)
    found = {(r.machine_id, r.hour): (r.readings, *(r[f] for f in FEATURES)) for r in live.plc_hourly_profile(spark, small).collect()}
    assert found == {k: (len(v), *(pytest.approx(sum(x) / len(v)) for x in zip(*v))) for k, v in hours.items() if k in found}
    assert {k for k in hours if k[0] is not None} <= found.keys()


def test_crosstab_of_two_models(spark, small, tables, readings):
    a, b = (tables.model(name, with_limits=False, check_runs=False) for name in ("plc_regimes_k3", "plc_regimes_k4"))
    want = Counter((oracle.nearest(v, a.centers)[1], oracle.nearest(v, b.centers)[1]) for _, _, v in readings.values())
    assert {(r.cluster_a, r.cluster_b): r.readings for r in live.model_assignment_crosstab(spark, small).collect()} == want


def test_keys_that_name_another_machine(spark, small):
    rows = live.plc_decoded(spark, small).collect()
    want = {key(r) for r in rows if None not in (r.msg_key, r.value, r.machine_id) and r.msg_key != str(r.machine_id)}
    assert {key(r) for r in live.key_payload_mismatch(spark, small).collect()} == want != set()


def expected(points, model, factor=3.0):
    """(readings, flags, flags by cluster 0's limit, cost, mean distance)"""
    near = [oracle.nearest(p, model.centers) for p in points]
    return (len(points), sum(d > factor * model.limit(c) for d, c in near), sum(d > factor * model.limit(0) for d, _ in near),
            pytest.approx(sum(d * d for d, _ in near)), pytest.approx(sum(d for d, _ in near) / len(points)))


def test_thousands_of_models(spark):
    points = [(float(i % 7), *[float(i % 3)] * 5) for i in range(50)]
    models = [Model(str(i), "r", {0: (i % 9 + 0.0,) * 6, 2: (1.0,) * 6, 5: (1.0,) * 6}, {0: 0.5, 2: i / 1000}) for i in range(3000)]
    df = spark.createDataFrame(points, [*FEATURES]).repartition(3)
    counts = {r.model: tuple(r)[2:] for r in many_models.score_counts(df, models).collect()}
    costs = {r.model: tuple(r)[3:] for r in many_models.clustering_cost(df, models).collect()}
    assert counts.keys() == costs.keys() == {m.name for m in models}
    for m in models[::97]:
        assert counts[m.name] + costs[m.name] == expected(points, m)
    assert [tuple(r) for r in many_models.score_counts(df.limit(0), models[:1]).collect()] == [("0", "r", 0, 0, 0)]
    assert many_models.clustering_cost(df, []).count() == 0
