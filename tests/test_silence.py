"""Alarms for silent machines: raised while they are silent, corrected by late records, equal to the batch report."""

import datetime as dt
import json

from regimewatch.functions.schemas import TOPIC_RECORD
from regimewatch.plans import live
from regimewatch.streaming.runs import silent_machine_alarms
from regimewatch.streaming.silence import activity_table, read_alarms, start_activity_stream
from regimewatch.streaming.sources import landed_topic

BASE = dt.datetime(2026, 3, 2)
HOUR = dt.timedelta(hours=1)


def test_alarms_follow_the_records(spark, tmp_path):
    table, landing, offsets = activity_table(f"{tmp_path}/activity"), f"{tmp_path}/landing", iter(range(99))
    assert read_alarms(spark, table).count() == 0

    def land(*sent):
        rows = [(0, next(offsets), BASE + hours * HOUR, "plc", None,
                 None if machine is None else json.dumps({"Machine Id": machine, "value": {"speed": None}})) for machine, hours in sent]
        spark.createDataFrame(rows, TOPIC_RECORD).write.mode("append").parquet(landing)

    def alarms(*sent):
        """Open and cleared alarms, in hours, after a run of the stream over the records so far."""
        land(*sent)
        query = start_activity_stream(landed_topic(spark, landing), table, f"{tmp_path}/checkpoint", "0 seconds")
        query.processAllAvailable()
        query.stop()
        hours = lambda ts: ts and (ts - BASE) / HOUR
        return sorted((r.machine_id, hours(r.last_seen), hours(r.due_at), hours(r.cleared_at)) for r in read_alarms(spark, table).collect())

    assert alarms((1, 0), (2, 0), (2, 6)) == []
    assert alarms((None, 7)) == [(1, 0, 6, None)]  # an unreadable record tells the time
    assert alarms((1, 20), (2, 12), (2, 18)) == [(1, 0, 6, 20)]
    assert alarms((1, 8), (1, 8)) == [(1, 0, 6, 8), (1, 8, 14, 20)]  # a late record splits the silence
    assert alarms((1, 4), (1, 14)) == []  # others end it
    assert alarms((3, 40)) == [(1, 20, 26, None), (2, 18, 24, None)]


def test_stream_equals_the_outage_report(spark, small):
    report = {(r.machine_id, r.last_seen, r.seen_again) for r in live.machine_outages(spark, small).collect()}
    found = silent_machine_alarms(spark, small).collect()
    assert report and {(r.machine_id, r.last_seen, r.cleared_at) for r in found} == report
    assert all(r.due_at == r.last_seen + 6 * HOUR for r in found) and len(found) == len(report)
