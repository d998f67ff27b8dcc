"""Machine outages and the stream that compares both limit rules."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from regimewatch.functions.schemas import READING_KEY
from regimewatch.operators import sequences
from regimewatch.plans import live
from regimewatch.plans.tables import SensorTables
from regimewatch.streaming import jobs, runs
from regimewatch.streaming.sources import TopicReplay

HOUR = dt.timedelta(hours=1)


def test_outages_equal_a_walk_over_sorted_times(spark, small):
    times = defaultdict(set)
    for r in live.plc_decoded(spark, small).where("value is not null and machine_id is not null").collect():
        times[r.machine_id].add(r.kafka_ts)
    newest = spark.read.parquet(f"{small}/plc_messages.parquet").agg(F.max("kafka_ts")).first()[0]
    want = set()
    for machine, seen in times.items():
        seen = sorted(seen)
        want |= {(machine, a, b, (b - a) / HOUR) for a, b in zip(seen, seen[1:]) if b - a > 6 * HOUR}
        if newest - seen[-1] > 6 * HOUR:
            want.add((machine, seen[-1], None, (newest - seen[-1]) / HOUR))
    got = {tuple(r) for r in live.machine_outages(spark, small).collect()}
    assert want and {r[:3] for r in got} == {r[:3] for r in want}
    hours = {r[:2]: r[3] for r in want}
    assert all(abs(r[3] - hours[r[:2]]) < 1e-9 for r in got)


def test_a_gap_of_exactly_the_limit_is_no_outage(spark):
    start = dt.datetime(2026, 3, 2, 5, 59)
    rows = [(1, start), (1, start + 6 * HOUR), (1, start + 6 * HOUR), (2, start), (None, start), (3, None)]
    df = spark.createDataFrame(rows, "machine_id long, kafka_ts timestamp")
    newest = F.lit(start + 6 * HOUR + dt.timedelta(seconds=1))
    got = sequences.machine_outages(df, newest).collect()
    assert [(r.machine_id, r.last_seen, r.seen_again) for r in got] == [(2, start, None)]


def test_both_rules_in_one_stream(spark, small, tmp_path):
    tables, folder, seen = SensorTables(spark, small), str(tmp_path), []
    out = jobs.PlcOutputs.under(folder)
    feed = TopicReplay(tables.plc_messages(), folder)
    feed.run(jobs.start_plc_scoring(feed.stream(), tables.model(), out, f"{folder}/checkpoint", trigger="0 seconds",
                                    limit_rule="both", preview=seen.append))
    stored = runs.read_table(spark, out.alerts, runs.DUAL_RULE_COLUMNS)
    keys = lambda df: {tuple(r) for r in df.select(*READING_KEY, "cluster", "distance").collect()}
    assert keys(stored.where("own_rule")) == keys(live.anomaly_filter(spark, small))
    assert keys(stored.where("cluster0_rule")) == keys(live.anomaly_score_cluster0(spark, small).where("is_anomaly"))
    assert stored.where("cluster = 0 and own_rule != cluster0_rule").isEmpty()
    assert seen and all(len(rows) <= jobs.PREVIEW_ROWS for rows in seen)
