"""Streaming jobs equal their batch counterparts, survive restarts and skip empty batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regimewatch.functions.schemas import READING_KEY, TOPIC_RECORD
from regimewatch.operators.sinks import KeyedTable, reading_table
from regimewatch.plans import live
from regimewatch.plans.tables import SensorTables
from regimewatch.streaming import jobs
from regimewatch.streaming.episodes import read_episodes, start_episode_stream, store_flags
from regimewatch.streaming.sources import TopicReplay


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def tables(spark, small):
    return SensorTables(spark, small)


def test_scoring_stream_equals_batch_and_restarts_cleanly(spark, small, tables, tmp_path):
    folder = str(tmp_path)
    model = tables.model()
    feed = TopicReplay(tables.plc_messages(), folder, slice_micros=3 * 24 * 3_600_000_000)
    # An empty file lands first, as a producer flush with no records would.
    spark.createDataFrame([], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(feed.landing)
    out = jobs.PlcOutputs.under(f"{folder}/out")
    calls = []

    def stop_once(table):
        calls.append(table)
        if calls.count("readings") == 2 and table == "readings" and "stopped" not in calls:
            calls.append("stopped")
            raise RuntimeError("stop between writes")

    q = jobs.start_plc_scoring(feed.stream(), model, out, f"{folder}/checkpoint", trigger="0 seconds",
                               between_writes=stop_once)
    fed = 0
    with pytest.raises(Exception):
        while fed < len(feed.slices):
            feed.feed(fed)
            fed += 1
            q.processAllAvailable()
    q.stop()
    assert "stopped" in calls
    q = jobs.start_plc_scoring(feed.stream(), model, out, f"{folder}/checkpoint", trigger="0 seconds")
    q.processAllAvailable()
    for i in range(fed, len(feed.slices)):
        feed.feed(i)
        q.processAllAvailable()
    q.stop()
    alerts = out.alerts.read(spark)
    cols = [*READING_KEY, "cluster", "distance", "is_anomaly"]
    assert rows_of(alerts, cols) == rows_of(live.anomaly_filter(spark, small), cols)
    stored = out.readings.read(spark)
    assert rows_of(stored, [*READING_KEY, "machine_id"]) == rows_of(live.plc_flatten(spark, small), [*READING_KEY, "machine_id"])
    quarantined = out.quarantine.read(spark)
    assert rows_of(quarantined, [*READING_KEY, "reason"]) == rows_of(live.invalid_reading_quarantine(spark, small), [*READING_KEY, "reason"])


def test_batch_counts_sum_to_records(spark, tables, tmp_path):
    folder = str(tmp_path)
    feed = TopicReplay(tables.plc_messages(), folder)
    table = jobs.batch_count_table(f"{folder}/counts")
    feed.run(jobs.start_batch_counts(feed.stream(), table, f"{folder}/checkpoint", trigger="0 seconds"))
    got = table.read(spark).collect()
    assert all(r.messages > 0 for r in got)
    assert sum(r.messages for r in got) == tables.plc_messages().count()


def test_windowed_counts_equal_batch(spark, small, tables, tmp_path):
    folder = str(tmp_path)
    model = tables.model()
    feed = TopicReplay(tables.plc_messages(), folder, slice_micros=2 * 24 * 3_600_000_000)
    table = jobs.window_table(f"{folder}/windows")
    feed.run(jobs.start_windowed_counts(feed.stream(), model, table, f"{folder}/checkpoint", trigger="0 seconds"))
    got = rows_of(table.read(spark), ["window_start", "machine_id", "readings", "anomalies"])
    scored = live.anomaly_score(spark, small).where("machine_id is not null")
    batch = scored.groupBy(F.window("kafka_ts", "10 minutes").start.alias("window_start"), "machine_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("is_anomaly"), 1)).alias("anomalies"))
    assert got == rows_of(batch, ["window_start", "machine_id", "readings", "anomalies"])


def test_latest_state_equals_batch(spark, small, tables, tmp_path):
    folder = str(tmp_path)
    model = tables.model()
    feed = TopicReplay(tables.plc_messages(), folder)
    table = jobs.state_table(f"{folder}/state")
    feed.run(jobs.start_latest_state(feed.stream(), model, table, f"{folder}/checkpoint", trigger="0 seconds"))
    got = rows_of(table.read(spark), ["machine_id", "kafka_ts", *READING_KEY])
    scored = live.anomaly_score(spark, small).where("machine_id is not null")
    best = scored.groupBy("machine_id").agg(F.max(F.struct("kafka_ts", *READING_KEY)).alias("s")).select(
        "machine_id", "s.*")
    assert got == rows_of(best, ["machine_id", "kafka_ts", *READING_KEY])


SMALL = "k int, v double"


def test_written_again_a_batch_replaces_its_rows(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ("k",))
    assert table.read(spark) is None
    table.insert(spark.createDataFrame([(1, 1.0), (2, 1.0), (2, 1.0)], SMALL), 0)
    table.insert(spark.createDataFrame([(3, 1.0)], SMALL), 1)
    table.insert(spark.createDataFrame([(1, 2.0), (3, None)], SMALL), 1)
    assert rows_of(table.read(spark).fillna(-1.0), ["k", "v"]) == [(1, 2.0), (2, 1.0), (3, -1.0)]
    table.insert(spark.createDataFrame([(4, 1.0)], SMALL), 1)
    assert rows_of(table.read(spark), ["k", "v"]) == [(1, 1.0), (2, 1.0), (4, 1.0)]


def test_a_repeated_write_replaces_one_cut_short(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ("k",))
    table.insert(spark.createDataFrame([(1, 1.0), (2, 1.0)], SMALL).repartition(2, "k"), 0)
    files = sorted((tmp_path / "t").glob("*/*.parquet"))
    files[-1].unlink()  # the write stopped before its last file was in place
    table.insert(spark.createDataFrame([(1, 1.0), (2, 1.0)], SMALL), 0)
    assert rows_of(table.read(spark), ["k", "v"]) == [(1, 1.0), (2, 1.0)]


def test_compaction_changes_no_row(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ("k",))
    for number in (0, 1, 2, 3, 4, 3):
        table.insert(spark.createDataFrame([(number, 0.0), (number + 1, float(number))], SMALL), number)
    table.insert(spark.createDataFrame([(9, 9.0)], SMALL))
    before, files = rows_of(table.read(spark), ["k", "v"]), lambda: len(list((tmp_path / "t").glob("*/*.parquet")))
    many = files()
    for _ in range(2):
        table.compact(spark)
        assert rows_of(table.read(spark), ["k", "v"]) == before and files() == 2 < many
    # A batch that is written again afterwards replaces its own rows only.
    table.insert(spark.createDataFrame([(5, 7.0)], SMALL), 4)
    assert rows_of(table.read(spark), ["k", "v"]) == [(0, 0.0), (1, 0.0), (2, 0.0), (3, 0.0), (4, 3.0), (5, 7.0), (9, 9.0)]


def test_compaction_deals_a_large_partition_to_several_tasks(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ("k",))
    for number in range(8):
        table.insert(spark.range(number * 20_000, (number + 1) * 20_000).selectExpr("id as k", "rand(0) as v"), number)
    before, files = table.read(spark).agg(F.count("k"), F.sum("k")).first(), lambda: len(list((tmp_path / "t").glob("*/*.parquet")))
    many = files()
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "700k")
    try:
        table.compact(spark)
    finally:
        spark.conf.unset(size)
    assert 1 < files() < many
    assert table.read(spark).agg(F.count("k"), F.sum("k")).first() == before


@pytest.mark.parametrize("batch", [None, 0])
def test_reading_does_not_gather_the_rows_of_a_batch(spark, tmp_path, capsys, batch):
    table = KeyedTable(f"{tmp_path}/t", ("k",))
    for v in (1.0, 2.0):
        table.insert(spark.createDataFrame([(1, v), (2, v)], SMALL), batch)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")  # as for a table too large to be sent to every task
    try:
        rows = table.read(spark)
        rows.explain()
        assert rows_of(rows, ["k", "v"]) == [(1, 2.0), (2, 2.0)]
    finally:
        spark.conf.unset(limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_larger_table_is_read_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("regimewatch.operators.sinks.TASK_ROWS", 2000, raising=False)
    table = KeyedTable(f"{tmp_path}/t", ("k",))
    for number in range(2):
        table.insert(spark.range(40_000).selectExpr("id k", f"{number} v"), number)
    rows = table.read(spark)
    assert rows.rdd.getNumPartitions() == 40
    assert rows.agg(F.count("k"), F.countDistinct("k"), F.min("v")).first() == (40_000, 40_000, 1)


def test_an_older_row_never_replaces_a_newer_one(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", ("k",), ("v",))
    for v in (2.0, 3.0, 1.0):
        table.insert(spark.createDataFrame([(1, v)], SMALL))
    assert rows_of(table.read(spark), ["k", "v"]) == [(1, 3.0)]


def test_late_flag_bridges_two_episodes(spark, tmp_path):
    flags = reading_table(f"{tmp_path}/flags")
    base = dt.datetime(2026, 3, 2, 23, 30)
    assert read_episodes(spark, flags).count() == 0

    def store(*rows):
        store_flags(spark.createDataFrame([(0, o, 0, m, base + dt.timedelta(minutes=t)) for o, m, t in rows],
                                          "kafka_partition int, kafka_offset bigint, msg_index int, machine_id bigint, kafka_ts timestamp"), flags)

    store((1, 7, 0), (2, 7, 10), (3, 7, 50), (4, 8, 0))
    assert rows_of(read_episodes(spark, flags), ["machine_id", "anomalies"]) == [(7, 1), (7, 2), (8, 1)]
    # A late flag 30 minutes in joins both episodes of machine 7; a replay changes nothing.
    for _ in range(2):
        store((9, 7, 30), (1, 7, 0))
    assert rows_of(read_episodes(spark, flags), ["machine_id", "episode_start", "episode_end", "anomalies"]) == [
        (7, base, base + dt.timedelta(minutes=50), 4), (8, base, base, 1)]


def test_episode_stream_equals_batch(spark, small, tables, tmp_path):
    folder = str(tmp_path)
    feed = TopicReplay(tables.plc_messages(), folder, slice_micros=7 * 24 * 3_600_000_000)
    flags = reading_table(f"{folder}/flags")
    feed.run(start_episode_stream(feed.stream(), tables.model(), flags, f"{folder}/checkpoint", trigger="0 seconds"))
    cols = ["machine_id", "episode_start", "episode_end", "anomalies"]
    assert rows_of(read_episodes(spark, flags), cols) == rows_of(live.anomaly_episodes(spark, small), cols)
