"""Reports against brute-force computations over the scored rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import oracle
import pytest
from pyspark.sql import functions as F

from regimewatch.operators import sequences
from regimewatch.plans import live


@pytest.fixture(scope="module")
def scored(spark, small):
    return [r.asDict() for r in live.anomaly_score(spark, small).collect()]


def day(ts):
    return ts.date()


def test_machine_rates_and_top(spark, small, scored):
    per = defaultdict(lambda: [0, 0])
    for r in scored:
        if r["machine_id"] is not None:
            per[r["machine_id"]][0] += 1
            per[r["machine_id"]][1] += int(r["is_anomaly"])
    got = {r.machine_id: (r.readings, r.anomalies, r.anomaly_rate) for r in live.machine_anomaly_rates(spark, small).collect()}
    assert got == {m: (n, a, a / n) for m, (n, a) in per.items()}
    ranked = sorted(((a, m) for m, (n, a) in per.items() if a > 0), key=lambda t: (-t[0], t[1]))[:10]
    top = live.top_anomalous_machines(spark, small).orderBy("rank").collect()
    assert [(r.rank, r.machine_id, r.anomalies) for r in top] == [(i + 1, m, a) for i, (a, m) in enumerate(ranked)]


def test_top_farthest(spark, small, scored):
    order = sorted(scored, key=lambda r: (-r["distance"], r["kafka_partition"], r["kafka_offset"], r["msg_index"]))[:20]
    got = live.top_farthest_readings(spark, small).orderBy("rank").collect()
    assert [(r.kafka_partition, r.kafka_offset, r.msg_index) for r in got] == [
        (r["kafka_partition"], r["kafka_offset"], r["msg_index"]) for r in order]


def test_daily_occupancy_and_histogram(spark, small, scored):
    occ = Counter((day(r["kafka_ts"]), r["cluster"]) for r in scored)
    got = {(r.day, r.cluster): r.readings for r in live.cluster_daily_occupancy(spark, small).collect()}
    assert got == dict(occ)
    hist = Counter((r["cluster"], math.floor(r["distance"] / 10.0)) for r in scored)
    got = {(r.cluster, r.bin): r.readings for r in live.distance_histogram(spark, small).collect()}
    assert got == dict(hist)


def test_quantiles_within_rank_error(spark, small, scored):
    by = defaultdict(list)
    for r in scored:
        by[r["cluster"]].append(r["distance"])
    for r in live.approx_distance_quantiles(spark, small).collect():
        d = sorted(by[r.cluster])
        n = len(d)
        assert r.readings == n and r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in d
            rank = sum(1 for x in d if x <= v)
            assert math.floor(p * n - 0.01 * n) <= rank <= math.ceil(p * n + 0.01 * n) + 1


def brute_episodes(flagged, gap=dt.timedelta(minutes=30)):
    by = defaultdict(list)
    for r in flagged:
        if r["machine_id"] is not None:
            by[r["machine_id"]].append(r["kafka_ts"])
    out = set()
    for m, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev < gap:
                n += 1
            else:
                out.add((m, start, prev, n))
                start, n = t, 1
            prev = t
        out.add((m, start, prev, n))
    return out


def test_episodes_match_sequential_scan(spark, small, scored):
    got = {(r.machine_id, r.episode_start, r.episode_end, r.anomalies) for r in live.anomaly_episodes(spark, small).collect()}
    assert got == brute_episodes([r for r in scored if r["is_anomaly"]])


def test_episodes_across_bucket_edges(spark):
    base = dt.datetime(2026, 3, 2, 0, 50)
    times = [0, 20, 40, 65, 100, 100, 140, 200, 229, 258, 300]
    rows = [(1, base + dt.timedelta(minutes=m)) for m in times] + [(2, base), (None, base)]
    df = spark.createDataFrame(rows, "machine_id bigint, kafka_ts timestamp")
    got = {(r.machine_id, r.episode_start, r.episode_end, r.anomalies) for r in sequences.alert_episodes(df).collect()}
    flagged = [{"machine_id": m, "kafka_ts": t} for m, t in rows]
    assert got == brute_episodes(flagged)


def test_drift_and_mix(spark, small, scored):
    drift = {r.cluster: r for r in live.threshold_drift(spark, small).collect()}
    assert set(drift) == {0, 1, 2}
    for c, r in drift.items():
        ds = [x["distance"] for x in scored if x["cluster"] == c]
        assert r.readings == len(ds) and math.isclose(r.live_mean, sum(ds) / len(ds), rel_tol=1e-9)
        assert math.isclose(r.ratio, r.live_mean / r.stored, rel_tol=1e-12)
    mix = live.regime_mix_by_machine(spark, small)
    sums = mix.groupBy("machine_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_outcomes_add_up(spark, small):
    out = {r.outcome: r.messages for r in live.decode_outcome_summary(spark, small).collect()}
    assert set(out) == {"no_message", "valid", "no_measurements", "missing_measurement", "non_finite"}
    assert out["valid"] == live.feature_extract(spark, small).count()
    assert out["valid"] + out["no_measurements"] + out["missing_measurement"] + out["non_finite"] == \
        live.plc_flatten(spark, small).count()


def test_volume_shares_and_profile(spark, small):
    vol = live.machine_message_volume(spark, small).collect()
    assert abs(sum(r.share for r in vol) - 1.0) < 1e-9
    prof = {r.feature: r for r in live.feature_profile(spark, small).collect()}
    n = live.feature_extract(spark, small).count()
    assert len(prof) == 6 and all(r.readings == n for r in prof.values())


def test_active_machines_within_tolerance(spark, small):
    valid = live.feature_extract(spark, small).join(
        live.plc_flatten(spark, small).select("kafka_partition", "kafka_offset", "msg_index", "machine_id"),
        ["kafka_partition", "kafka_offset", "msg_index"]).where("machine_id is not null")
    exact = {r.d: r.n for r in valid.groupBy(F.to_date("kafka_ts").alias("d")).agg(
        F.countDistinct("machine_id").alias("n")).collect()}
    for r in live.approx_active_machines(spark, small).collect():
        assert abs(r.machines - exact[r.day]) <= 0.05 * exact[r.day] and r.machines <= r.readings


@pytest.fixture(scope="module")
def pi_rows(spark, odd):
    out = {}
    for r in spark.read.parquet(f"{odd}/pi_messages.parquet").collect():
        for i, vals in oracle.pi_rows(r.payload):
            out[(r.kafka_partition, r.kafka_offset, i)] = (r.kafka_ts, dict(zip(oracle.PI_FIELDS, vals)))
    return list(out.values())


def _finite(v):
    return v is not None and math.isfinite(v)


def test_pi_reports_match_brute_force(spark, odd, pi_rows):
    hours = defaultdict(list)
    days = defaultdict(list)
    for ts, v in pi_rows:
        hours[ts.replace(minute=0, second=0, microsecond=0)].append(v)
        days[ts.date()].append(v)
    got = {r.hour: r for r in live.pi_hourly_conditions(spark, odd).collect()}
    assert got.keys() == hours.keys()
    for h, vs in hours.items():
        temps = [v["temperature"] for v in vs if _finite(v["temperature"])]
        hums = [v["humidity"] for v in vs if _finite(v["humidity"])]
        r = got[h]
        assert r.messages == len(vs)
        assert (r.max_temperature is None and not temps) or r.max_temperature == max(temps)
        assert (r.mean_temperature is None and not temps) or math.isclose(r.mean_temperature, sum(temps) / len(temps))
        assert (r.mean_humidity is None and not hums) or math.isclose(r.mean_humidity, sum(hums) / len(hums))
    got = {r.day: (r.messages, r.vibration_events, r.co_events, r.both_events)
           for r in live.pi_detection_counts(spark, odd).collect()}
    want = {}
    for d, vs in days.items():
        vib = [v["vibration-detected"] == 1.0 for v in vs]
        co = [v["Carbon_monoxide-detected"] == 1.0 for v in vs]
        want[d] = (len(vs), sum(vib), sum(co), sum(a and b for a, b in zip(vib, co)))
    assert got == want
    quality = {r.field: (r.messages, r.nulls, r.non_finite, r.off_scale) for r in live.pi_field_quality(spark, odd).collect()}
    names = {"vibration_detected": "vibration-detected", "temperature": "temperature",
             "carbon_monoxide_detected": "Carbon_monoxide-detected", "humidity": "humidity"}
    for field, raw in names.items():
        vals = [v[raw] for _, v in pi_rows]
        off = sum(1 for x in vals if _finite(x) and x not in (0.0, 1.0)) if field.endswith("_detected") else 0
        assert quality[field] == (len(vals), sum(x is None for x in vals),
                                  sum(x is not None and not math.isfinite(x) for x in vals), off)


@pytest.mark.parametrize("bucket_minutes", [1, 5])
def test_episodes_with_small_buckets(spark, small, scored, bucket_minutes):
    flagged = live.anomaly_filter(spark, small)
    got = {(r.machine_id, r.episode_start, r.episode_end, r.anomalies)
           for r in sequences.alert_episodes(flagged, bucket_micros=bucket_minutes * 60_000_000).collect()}
    assert got == brute_episodes([r for r in scored if r["is_anomaly"]])
