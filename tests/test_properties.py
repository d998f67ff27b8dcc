"""Property tests: nearest centre and flags against brute force on generated inputs."""

import oracle
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regimewatch.functions.schemas import FEATURES
from regimewatch.operators import scoring
from regimewatch.operators.catalog import Model

coord = st.integers(min_value=-20, max_value=20).map(float)
point = st.tuples(*[coord] * 6)


def frame(spark, pts, partitions):
    rows = [(0, i, 0, None, 1, *p) for i, p in enumerate(pts)]
    schema = ("kafka_partition int, kafka_offset bigint, msg_index int, kafka_ts timestamp, machine_id bigint, "
              + ", ".join(f"{f} double" for f in FEATURES))
    return spark.createDataFrame(rows, schema).repartition(partitions)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=st.lists(point, min_size=1, max_size=40),
       centres=st.lists(point, min_size=1, max_size=6),
       limits=st.lists(st.integers(min_value=0, max_value=30).map(float), min_size=6, max_size=6),
       partitions=st.integers(min_value=1, max_value=5))
def test_nearest_and_flags_match_brute_force(spark, pts, centres, limits, partitions):
    # Small integer coordinates make exact ties between centres common.
    model = Model("p", "r", dict(enumerate(centres)), {i: limits[i] for i in range(len(centres)) if i % 2 == 0})
    got = {r.kafka_offset: (r.cluster, r.distance, r.is_anomaly)
           for r in scoring.anomaly_score(frame(spark, pts, partitions), model).collect()}
    for i, p in enumerate(pts):
        d, k = oracle.nearest(p, model.centers)
        assert got[i][0] == k and got[i][1] == d
        assert got[i][2] == (d > 3 * model.limit(k))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 300)), min_size=1, max_size=40),
       cuts=st.lists(st.integers(0, 40), max_size=4),
       again=st.integers(0, 4))
def test_any_batch_split_stores_each_key_once(spark, tmp_path_factory, keys, cuts, again):
    from regimewatch.operators.sinks import reading_table

    rows = [(p, o, 0, float(o)) for p, o in keys]
    bounds = sorted({0, len(rows), *[c for c in cuts if c < len(rows)]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    table = reading_table(str(tmp_path_factory.mktemp("sink")))
    schema = "kafka_partition int, kafka_offset bigint, msg_index int, v double"
    for batch in batches + batches[again % len(batches):][:1]:
        table.insert(spark.createDataFrame(batch, schema))
    stored = sorted(tuple(r) for r in table.read(spark).collect())
    assert stored == sorted(set(rows))
