"""Environment readings beside alert episodes, recovered payloads, and the fields of historical files."""

import datetime as dt
import json
import math
import random

import pytest
from regimewatch.functions.schemas import FEATURES
from regimewatch.operators.conditions import episode_conditions
from regimewatch.operators.fields import field_report
from regimewatch.plans import live
from regimewatch.streaming.jobs import PlcOutputs

BASE = dt.datetime(2026, 3, 2, 23)
PI = "kafka_ts timestamp, vibration_detected double, temperature double, carbon_monoxide_detected double, humidity double"
EPISODES = "machine_id long, episode_start timestamp, episode_end timestamp, anomalies long"


def conditions(episodes, pi, lead):
    """The report by comparing every episode with every reading."""
    found = {}
    for machine, start, end, n in episodes:
        inside = [r for r in pi if start - dt.timedelta(seconds=lead) <= r[0] <= end]
        known = lambda k: [r[k] for r in inside if r[k] is not None and math.isfinite(r[k])]
        mean = lambda x: pytest.approx(sum(x) / len(x)) if x else None
        found[machine, start] = (end, n, len(inside), sum(r[1] == 1 for r in inside), sum(r[3] == 1 for r in inside),
                                 mean(known(2)), mean(known(4)))
    return found


def as_dict(df):
    return {(r.machine_id, r.episode_start): tuple(r)[2:] for r in df.collect()}


def test_overlapping_episodes(spark):
    rng = random.Random(1)
    at = lambda: BASE + dt.timedelta(seconds=rng.randrange(0, 30_000, 30))  # many equal times, many at the edges
    value = lambda: rng.choice((None, math.nan, math.inf, 20.5, 21.0, -3.0))
    pi = [(at(), rng.choice((0.0, 1.0, None, 2.0)), value(), rng.choice((0.0, 1.0)), value()) for _ in range(1500)]
    pi.append((BASE, 1.0, 1e300, 1.0, 20.0))  # one wild value must not spoil later episodes
    episodes = [(m, s, s + dt.timedelta(seconds=rng.choice((0, 0, 30, 600, 1200, 9000))), m) for m in range(60) for s in {at(), at()}]
    episodes.append((99, BASE + dt.timedelta(days=9), BASE + dt.timedelta(days=9), 1))
    for lead in (600, 45):
        found = episode_conditions(spark.createDataFrame(episodes, EPISODES), spark.createDataFrame(pi, PI), lead)
        assert as_dict(found) == conditions(episodes, pi, lead)
    none = episode_conditions(spark.createDataFrame(episodes[:3], EPISODES), spark.createDataFrame([], PI))
    assert {tuple(r)[4:] for r in none.collect()} == {(0, 0, 0, None, None)}
    assert episode_conditions(spark.createDataFrame([], EPISODES), spark.createDataFrame(pi, PI)).count() == 0


@pytest.mark.parametrize("folder", ("small", "odd"))
def test_stored_episodes(spark, folder, request):
    root = request.getfixturevalue(folder)
    pi = [(r.kafka_ts, r.vibration_detected, r.temperature, r.carbon_monoxide_detected, r.humidity)
          for r in live.pi_normalize(spark, root).collect()]
    episodes = [tuple(r) for r in live.anomaly_episodes(spark, root).collect()]
    assert as_dict(live.episode_conditions(spark, root)) == conditions(episodes, pi, 600)


def message(machine, **changes):
    """A message with made-up measurements."""
    return {"Machine Id": machine, "value": {f: k + 0.5 for k, f in enumerate(FEATURES)} | changes}


GOOD = tuple(k + 0.5 for k in range(6))


def test_fields_of_files(spark):
    old, new = message(1), message(2)
    new["value"]["velocity"] = new["value"].pop("speed")
    new["value"]["unit"] = {"name": "rpm", "a.b": [1]}
    contents = [json.dumps(old), json.dumps([new, 7, {"Machine Id": "3", "value": None}]), json.dumps(old) + "\n{}", "[]", "{}", "", "{'a': 1}", '{"a": ']
    files = spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "path string, content string")
    found = {r.field: tuple(r)[1:] for r in field_report(files).collect()}
    assert found["Machine Id"] == (["number", "string"], 3, 0.75, True, None)
    assert found["value"] == (["null", "object"], 3, 0.75, True, None)
    assert found["value.speed"] == (["number"], 2, 0.5, True, None)
    assert found["value.velocity"] == (["number"], 1, 0.25, False, "speed")
    assert found["value.unit"] == (["object"], 1, 0.25, False, "speed")
    assert found["value.unit.a.b"] == (["array"], 1, 0.25, False, None)
    assert len(found) == 2 + len(FEATURES) + 4
    assert field_report(files.limit(0)).count() == 0
