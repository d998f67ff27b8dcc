"""Batch jobs over the landed PLC and Pi topic tables.

Each function reads the tables it needs from ``root`` and returns the
report as a DataFrame; nothing is collected except a model's few centre and
limit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.functions.schemas import FEATURES, READING_KEY, RECORD_KEY
from regimewatch.operators import conditions, decode, many_models, readings, reports, scoring, sequences
from regimewatch.operators.catalog import DEFAULT_FACTOR, usable_models
from regimewatch.plans.tables import DEFAULT_MODEL, SensorTables


def _t(spark: SparkSession, root: str) -> SensorTables:
    return SensorTables(spark, root)


# ---------------------------------------------------------------- decoding

def plc_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Decoded PLC messages (id and nested value), each record once."""
    d = decode.plc_decode(_t(spark, root).plc_messages())
    return decode.drop_replays(d, READING_KEY)


def pi_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Decoded Pi messages with their original field names, each record once."""
    d = decode.pi_decode(_t(spark, root).pi_messages())
    return decode.drop_replays(d, READING_KEY)


def plc_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Machine id plus six measurements per decoded PLC message."""
    return readings.plc_readings(_t(spark, root).plc_messages())


def pi_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Pi readings with snake-case field names."""
    d = decode.pi_normalize(decode.pi_decode(_t(spark, root).pi_messages()))
    return decode.drop_replays(d, READING_KEY)


def feature_extract(spark: SparkSession, root: str) -> DataFrame:
    """Valid PLC readings as six double features."""
    return readings.feature_extract(_t(spark, root).plc_messages())


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """Valid PLC readings as one feature array in model order."""
    return readings.feature_vector(readings.valid_readings(_t(spark, root).plc_messages()))


def invalid_reading_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """PLC readings that cannot be scored, with payload and reason."""
    return readings.quarantine(_t(spark, root).plc_messages())


def message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """PLC topic records with consumer replays removed."""
    return decode.drop_replays(_t(spark, root).plc_messages(), RECORD_KEY)


def decode_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """PLC messages counted by decode outcome."""
    recs = _t(spark, root).plc_messages()
    exploded = decode.explode_messages(recs, "payload", decode.PLC_MESSAGE,
                                       ["kafka_partition", "kafka_offset"], outer=True)
    value = F.col("msg").getField("value")
    flat = exploded.select("kafka_partition", "kafka_offset", "msg_index",
                           *[value.getField(f).alias(f) for f in FEATURES])
    return reports.decode_outcome_summary(decode.drop_replays(flat, READING_KEY))


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose record key names another machine than the payload."""
    return reports.key_payload_mismatch(plc_decoded(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """PLC records created more than a minute before an earlier record of their partition."""
    return sequences.late_records(_t(spark, root).plc_messages())


def machine_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages and valid readings per machine with its traffic share."""
    return reports.machine_message_volume(plc_decoded(spark, root))


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of each measurement over valid readings."""
    return reports.feature_profile(readings.valid_readings(_t(spark, root).plc_messages()))


def plc_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hourly measurement means per machine."""
    return reports.plc_hourly_profile(readings.valid_readings(_t(spark, root).plc_messages()))


def approx_active_machines(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct machines with valid readings per day."""
    return reports.approx_active_machines(readings.valid_readings(_t(spark, root).plc_messages()))


# ---------------------------------------------------------------- Pi reports

def pi_hourly_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperature and humidity summary from the Pi sensors."""
    return reports.pi_hourly_conditions(pi_normalize(spark, root))


def pi_detection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily vibration and carbon-monoxide detections."""
    return reports.pi_detection_counts(pi_normalize(spark, root))


def pi_field_quality(spark: SparkSession, root: str) -> DataFrame:
    """Null and non-finite counts per Pi field."""
    return reports.pi_field_quality(pi_normalize(spark, root))


# ---------------------------------------------------------------- scoring

def _valid(spark, root):
    return readings.valid_readings(_t(spark, root).plc_messages())


def centroid_distances(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Distance from every valid reading to every centre of ``model``."""
    m = _t(spark, root).model(model, with_limits=False, check_runs=False)
    return scoring.centroid_distances(_valid(spark, root), m)


def nearest_centroid(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Nearest centre of ``model`` and its distance, per valid reading."""
    m = _t(spark, root).model(model, with_limits=False, check_runs=False)
    return scoring.nearest_centroid(_valid(spark, root), m)


def cluster_predict(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The cluster ``model`` predicts for each valid reading."""
    m = _t(spark, root).model(model, with_limits=False, check_runs=False)
    return scoring.cluster_predict(_valid(spark, root), m)


def threshold_lookup(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each valid reading's cluster and that cluster's stored limit."""
    m = _t(spark, root).model(model, check_runs=False)
    return scoring.threshold_lookup(_valid(spark, root), m)


def anomaly_score(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                  factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Every valid reading scored against its own cluster's limit."""
    m = _t(spark, root).model(model)
    return scoring.anomaly_score(_valid(spark, root), m, factor, "own")


def anomaly_score_cluster0(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                           factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Every valid reading scored against cluster 0's limit, the legacy alert rule."""
    m = _t(spark, root).model(model)
    return scoring.anomaly_score(_valid(spark, root), m, factor, "cluster0")


def anomaly_filter(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Only the flagged readings."""
    return scoring.anomaly_filter(anomaly_score(spark, root, model))


def machine_anomaly_rates(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Readings, flags and flag rate per machine."""
    return reports.machine_anomaly_rates(anomaly_score(spark, root, model))


def top_anomalous_machines(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, n: int = 10) -> DataFrame:
    """The machines with the most flags."""
    return reports.top_anomalous_machines(machine_anomaly_rates(spark, root, model), n)


def top_farthest_readings(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, n: int = 20) -> DataFrame:
    """The readings farthest from their nearest centre."""
    return reports.top_farthest_readings(anomaly_score(spark, root, model), n)


def cluster_daily_occupancy(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Readings and flags per day and cluster."""
    return reports.cluster_daily_occupancy(anomaly_score(spark, root, model))


def threshold_drift(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Live mean distance per cluster against its stored limit."""
    m = _t(spark, root).model(model, check_runs=False)
    return reports.threshold_drift(scoring.nearest_centroid(_valid(spark, root), m), m)


def threshold_factor_sweep(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Flag counts for candidate factors under both limit rules."""
    m = _t(spark, root).model(model, check_runs=False)
    return reports.threshold_factor_sweep(scoring.nearest_centroid(_valid(spark, root), m), m)


def regime_mix_by_machine(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Share of each machine's readings per regime."""
    return reports.regime_mix_by_machine(cluster_predict(spark, root, model))


def nearest_center_margin(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Two nearest centres per reading and the gap between them."""
    m = _t(spark, root).model(model, with_limits=False, check_runs=False)
    return scoring.nearest_center_margin(_valid(spark, root), m)


def distance_histogram(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, width: float = 10.0) -> DataFrame:
    """Readings per cluster and distance bin."""
    return reports.distance_histogram(nearest_centroid(spark, root, model), width)


def approx_distance_quantiles(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Approximate distance percentiles per cluster."""
    return reports.approx_distance_quantiles(nearest_centroid(spark, root, model))


def score_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Flag counts of every usable saved model over the same readings."""
    t = _t(spark, root)
    return many_models.score_counts(_valid(spark, root), usable_models(t.centers(), t.limits()))


def model_assignment_crosstab(spark: SparkSession, root: str, model_a: str = DEFAULT_MODEL,
                              model_b: str = "plc_regimes_k4") -> DataFrame:
    """Readings per pair of clusters two models assign."""
    t = _t(spark, root)
    a = t.model(model_a, with_limits=False, check_runs=False)
    b = t.model(model_b, with_limits=False, check_runs=False)
    return reports.model_assignment_crosstab(_valid(spark, root), a, b)


def anomaly_episodes(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each machine's flagged readings grouped into episodes split by 30-minute gaps."""
    return sequences.alert_episodes(anomaly_filter(spark, root, model))


def episode_conditions(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                       lead_seconds: int = conditions.LEAD_SECONDS) -> DataFrame:
    """Alert episodes beside what the environment sensors reported at the time."""
    return conditions.episode_conditions(anomaly_episodes(spark, root, model), pi_normalize(spark, root), lead_seconds)


def machine_outages(spark: SparkSession, root: str, limit_seconds: int = sequences.OUTAGE_SECONDS) -> DataFrame:
    """Spells in which a machine sent no readings, those still going on included."""
    records = _t(spark, root).plc_messages()
    sent = decode.plc_decode(records).where("value is not null")
    return sequences.machine_outages(sent, records.select(F.max("kafka_ts")).scalar(), limit_seconds)


# PLC records with consumer replays removed, stated directly over the table.
MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset)
       kafka_partition, kafka_offset, kafka_ts, topic, msg_key, payload
FROM plc_messages
"""

# Records created more than a minute before an earlier record of their partition.
LATE_MESSAGE_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts FROM plc_messages),
m AS (SELECT *, max(kafka_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
      FROM r)
SELECT kafka_partition, kafka_offset, kafka_ts, max_earlier_ts,
       (epoch_us(max_earlier_ts) - epoch_us(kafka_ts)) / 1e6 AS lateness_seconds
FROM m WHERE (epoch_us(max_earlier_ts) - epoch_us(kafka_ts)) / 1e6 > 60
"""
