"""K-means fit conditions, training outputs and catalog saves."""

import math
import os

import oracle
import pytest

from regimewatch.functions.schemas import FEATURES
from regimewatch.operators import decode, readings, reports, scoring
from regimewatch.operators.catalog import Model
from regimewatch.plans import live, retraining
from regimewatch.plans.tables import SensorTables


def check_fixed_point(points, fit, k):
    assert len(fit.centers) == min(k, len(set(points)))
    assign = [oracle.nearest(p, fit.centers)[1] for p in points]
    assert sum(fit.sizes.values()) == len(points)
    for c, centre in fit.centers.items():
        members = [p for p, a in zip(points, assign) if a == c]
        assert len(members) == fit.sizes[c] > 0
        for i in range(6):
            mean = sum(m[i] for m in members) / len(members)
            assert math.isclose(centre[i], mean, rel_tol=1e-9, abs_tol=1e-9)
    assert list(fit.centers) == list(range(len(fit.centers)))
    assert [fit.centers[c] for c in sorted(fit.centers)] == sorted(fit.centers.values())
    cost = sum(oracle.nearest(p, fit.centers)[0] ** 2 for p in points)
    assert math.isclose(fit.cost, cost, rel_tol=1e-9)


def test_history_files_read_whole_from_storage(spark, small, tmp_path):
    # Land a few of the stored history files as real files, then read them whole.
    files = spark.read.parquet(f"{small}/history_files.parquet").orderBy("path").limit(6).collect()
    folder = tmp_path / "history"
    folder.mkdir()
    for i, f in enumerate(files):
        (folder / f"file-{i}.json").write_text(f.content, encoding="utf-8")
    from regimewatch.sources.tables import read_history_files

    got = read_history_files(spark, str(folder))
    rows = {r.path.rsplit("/", 1)[-1]: (r.content, r.size_bytes) for r in got.collect()}
    assert len(rows) == len(files)
    for i, f in enumerate(files):
        assert rows[f"file-{i}.json"] == (f.content, f.size_bytes)
    scanned = decode.history_scan(got).count()
    expected = decode.history_scan(spark.createDataFrame([(f.path, f.content) for f in files], "path string, content string")).count()
    assert scanned == expected


def test_retraining_follows_the_drift(spark, small):
    live_readings = live.feature_extract(spark, small)
    kept = retraining.retrain_on_drift(spark, small, bound=1e9).collect()
    stored = SensorTables(spark, small).model()
    assert {r.cluster: (tuple(r.center), r.threshold) for r in kept} == {c: (x, stored.limits[c]) for c, x in stored.centers.items()}
    assert {(r.run_id, r.retrained) for r in kept} == {(stored.run_id, False)}
    new = retraining.retrain_on_drift(spark, small, bound=0.0).collect()
    assert all(r.retrained for r in new) and len({r.run_id for r in new} | {stored.run_id}) == 2
    points = [tuple(r[f] for f in FEATURES) for r in live_readings.collect()]
    centers, far = {r.cluster: tuple(r.center) for r in new}, {}
    for point in points:
        distance, cluster = oracle.nearest(point, centers)
        far.setdefault(cluster, []).append(distance)
    assert {r.cluster: r.threshold for r in new} == {c: pytest.approx(sum(d) / len(d)) for c, d in far.items()}
    # Against its own limits the new model has not drifted.
    model = Model("m", "r", centers, {r.cluster: r.threshold for r in new})
    ratios = [r.ratio for r in reports.threshold_drift(scoring.nearest_centroid(live_readings, model), model).collect()]
    assert ratios == [pytest.approx(1.0)] * len(new)
