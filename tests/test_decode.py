"""Payload decoding against hand-written cases and a plain-Python decoder."""

import math

import oracle
import pytest
from pyspark.sql import functions as F

from regimewatch.functions.schemas import FEATURES
from regimewatch.operators import decode, readings
from regimewatch.sources.tables import read_topic_table

# A PLC and a Pi message as producers send them; made up for the tests.
MSG = ('{"Machine Id": 7, "value": {"humidity": 41.5, "speed": 1048.0, "temperature": 61.25, '
       '"vibration": 1.5, "viscosity": 29.75, "weight": 203.0}}')
PI = '{"vibration-detected": 0.0, "temperature": 22.5, "Carbon_monoxide-detected": 1.0, "humidity": 48.25}'


def records(spark, payloads):
    rows = [(0, i, None, "plc", None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, topic string, msg_key string, payload string")


def flat(spark, payloads):
    out = readings.plc_rows(records(spark, payloads)).orderBy("kafka_offset", "msg_index").collect()
    return [(r.kafka_offset, r.msg_index, r.machine_id, tuple(r[f] for f in FEATURES)) for r in out]


def test_payload_cases(spark):
    cases = [
        MSG,                                   # 0 valid
        MSG.replace("1048.0", "1048"),         # 1 integer measurement
        MSG.replace("}}", '}, "firmware": "v2"}'),  # 2 extra field
        MSG.replace("1048.0", "null"),         # 3 null speed
        MSG.replace("1048.0", '"fast"'),       # 4 word speed
        MSG.replace('"speed"', '"Speed"'),     # 5 capitalised key
        MSG.replace("1048.0", '"NaN"'),        # 6 quoted NaN
        MSG.replace("7,", '"M1",'),            # 7 text id
        '{"Machine Id": 7}',                   # 8 no value
        MSG[:60],                              # 9 cut short
        "5",                                   # 10 bare scalar
        "[" + MSG + "," + MSG + "]",           # 11 array of two
        "[" + MSG + ", 5]",                    # 12 message and a number
        MSG + MSG,                             # 13 two objects back to back
        "",                                    # 14 empty
        "   ",                                 # 15 blank
        "[]",                                  # 16 empty array
        None,                                  # 17 tombstone
        MSG.replace("Machine Id", "Machine\\u0020Id"),  # 18 escaped key
    ]
    got = flat(spark, cases)
    by_offset = {}
    for off, idx, mid, feats in got:
        by_offset.setdefault(off, []).append((idx, mid, feats))
    full = (41.5, 1048.0, 61.25, 1.5, 29.75, 203.0)
    assert by_offset[0] == [(0, 7, full)]
    assert by_offset[1] == [(0, 7, full)]
    assert by_offset[2] == [(0, 7, full)]
    assert by_offset[3][0][2][1] is None and by_offset[4][0][2][1] is None and by_offset[5][0][2][1] is None
    assert math.isnan(by_offset[6][0][2][1])
    assert by_offset[7] == [(0, None, full)]
    assert by_offset[8] == [(0, 7, (None,) * 6)]
    assert by_offset[9][0][2] == (None,) * 6
    assert by_offset[10] == [(0, None, (None,) * 6)]
    assert by_offset[11] == [(0, 7, full), (1, 7, full)]
    assert by_offset[12] == [(0, None, (None,) * 6)]
    assert by_offset[13] == [(0, 7, full)]
    for gone in (14, 15, 16, 17):
        assert gone not in by_offset
    assert by_offset[18] == [(0, 7, full)]


def test_every_cut_of_a_message_keeps_no_measurement(spark):
    cuts = [MSG[:n] for n in range(1, len(MSG))]
    got = flat(spark, cuts)
    assert all(feats == (None,) * 6 for _, _, _, feats in got)
    assert len({off for off, *_ in got}) == len(cuts)


def test_pi_decode_and_rename(spark):
    cases = [PI, PI.replace("0.0", "true"), PI.replace("vibration-detected", "vibration_detected"), "{}", PI[:30]]
    rows = decode.pi_normalize(decode.pi_decode(records(spark, cases))).orderBy("kafka_offset").collect()
    assert [r.kafka_offset for r in rows] == [0, 1, 2, 3, 4]
    assert (rows[0].vibration_detected, rows[0].temperature, rows[0].carbon_monoxide_detected, rows[0].humidity) == (0.0, 22.5, 1.0, 48.25)
    assert rows[1].vibration_detected is None
    assert rows[2].vibration_detected is None and rows[2].temperature == 22.5
    assert all(rows[4][c] is None for c in ("vibration_detected", "temperature", "carbon_monoxide_detected", "humidity"))


def _eq(a, b):
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_matches_plain_python(spark, request, which):
    root = request.getfixturevalue(which)
    recs = read_topic_table(spark, f"{root}/plc_messages.parquet")
    got = {(r.kafka_partition, r.kafka_offset, r.msg_index): (r.machine_id, tuple(r[f] for f in FEATURES))
           for r in readings.plc_rows(recs).collect()}
    expected, malformed = {}, set()
    for r in recs.collect():
        for i, mid, feats, bad in oracle.plc_rows(r.payload):
            expected[(r.kafka_partition, r.kafka_offset, i)] = (mid, feats)
            if bad:
                malformed.add((r.kafka_partition, r.kafka_offset, i))
    assert got.keys() == expected.keys()
    for k, (mid, feats) in expected.items():
        assert all(_eq(a, b) for a, b in zip(got[k][1], feats)), k
        if k not in malformed:
            assert got[k][0] == mid, k


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pi_decode_matches_plain_python(spark, request, which):
    root = request.getfixturevalue(which)
    recs = read_topic_table(spark, f"{root}/pi_messages.parquet")
    got = {(r.kafka_partition, r.kafka_offset, r.msg_index): tuple(r[f] for f in oracle.PI_FIELDS)
           for r in decode.pi_decode(recs).collect()}
    expected = {}
    for r in recs.collect():
        for i, vals in oracle.pi_rows(r.payload):
            expected[(r.kafka_partition, r.kafka_offset, i)] = vals
    assert got.keys() == expected.keys()
    for k, vals in expected.items():
        assert all(_eq(a, b) for a, b in zip(got[k], vals)), k


def test_valid_plus_quarantine_is_everything(spark, odd):
    recs = read_topic_table(spark, f"{odd}/plc_messages.parquet")
    key = ["kafka_partition", "kafka_offset", "msg_index"]
    allrows = readings.plc_readings(recs).select(*key)
    valid = readings.feature_extract(recs).select(*key)
    bad = readings.quarantine(recs).select(*key)
    assert valid.join(bad, key).count() == 0
    assert valid.unionByName(bad).exceptAll(allrows).count() == 0
    assert allrows.exceptAll(valid.unionByName(bad)).count() == 0
    reasons = {r.reason for r in readings.quarantine(recs).select("reason").distinct().collect()}
    assert reasons <= {"no_measurements", "missing_measurement", "non_finite"}


def test_replays_count_once(spark, odd):
    recs = read_topic_table(spark, f"{odd}/plc_messages.parquet")
    rows = readings.plc_readings(recs)
    assert rows.count() == rows.select("kafka_partition", "kafka_offset", "msg_index").distinct().count()
    doubled = readings.plc_readings(recs.unionByName(recs))
    assert doubled.count() == rows.count()


def test_history_scan_rules(spark):
    # Historical file contents, made up for the test.
    files = [
        ("a", "{\n  " + MSG[1:]),                              # pretty object
        ("b", "[" + MSG + ",\n" + MSG + "]"),                 # array of two
        ("c", MSG + "\n" + MSG),                              # JSON lines: first only
        ("d", MSG.replace("1048.0", '"2.5"').replace("7,", '"17",')),  # quoted numbers
        ("e", ""), ("f", "[]"), ("g", "{}"), ("h", MSG[:50]),
    ]
    df = spark.createDataFrame(files, "path string, content string")
    rows = decode.history_scan(df).orderBy("path", "msg_index").collect()
    by = {}
    for r in rows:
        by.setdefault(r.path, []).append((r.msg_index, r.machine_id, tuple(r[f] for f in FEATURES)))
    full = (41.5, 1048.0, 61.25, 1.5, 29.75, 203.0)
    assert by["a"] == [(0, 7, full)]
    assert by["b"] == [(0, 7, full), (1, 7, full)]
    assert by["c"] == [(0, 7, full)]
    assert by["d"] == [(0, 17, (41.5, 2.5, 61.25, 1.5, 29.75, 203.0))]
    assert "e" not in by and "f" not in by
    assert by["g"] == [(0, None, (None,) * 6)]
    assert by["h"][0][2] == (None,) * 6 and len(by["h"]) == 1
    wf = {r.path: r.w for r in df.select("path", decode.well_formed(F.col("content")).alias("w")).collect()}
    assert wf == {"a": True, "b": True, "c": False, "d": True, "e": False, "f": True, "g": True, "h": False}
