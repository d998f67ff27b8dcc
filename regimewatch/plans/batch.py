"""Batch rescoring of stored PLC messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.functions.columns import invalid_reason
from regimewatch.functions.schemas import READING_KEY
from regimewatch.operators import decode, scoring
from regimewatch.operators.catalog import DEFAULT_FACTOR, Model
from regimewatch.plans.tables import DEFAULT_MODEL, SensorTables
from regimewatch.session import work_dir

SCORED_COLUMNS = (*READING_KEY, "kafka_ts", "machine_id", "cluster", "distance", "threshold",
                  "is_anomaly", "model", "run_id")
SCORED_TABLE = ("kafka_partition int, kafka_offset long, msg_index int, kafka_ts timestamp, machine_id long, cluster int, "
                "distance double, threshold double, is_anomaly boolean, model string, run_id string, outcome string")
QUARANTINE_COLUMNS = (*READING_KEY, "kafka_ts", "machine_id", "payload", "reason")


def rescore(records: DataFrame, model: Model, out: str, factor: float = DEFAULT_FACTOR,
            limit_rule: str = "own") -> tuple[str, str]:
    """Decode, validate and score every stored record in one pass.

    Each record counts once.  Records are decoded once and de-duplicated in
    one shuffle; payload text is kept only for invalid readings, so valid
    ones move through the shuffle as a few numbers.  Scored and quarantined
    readings are written by one job as the ``outcome=scored`` and
    ``outcome=quarantine`` partitions of ``out``, whose paths are returned.
    """
    flat = decode.plc_flatten(decode.plc_decode(records, keep_payload=True), extra=("payload",))
    flat = flat.withColumn("reason", invalid_reason())
    flat = flat.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    rows = decode.drop_replays(flat, READING_KEY)
    valid = F.col("reason").isNull()
    scored = scoring.with_model(scoring.score(rows, model, factor, limit_rule), model)
    both = scored.select(
        *READING_KEY, "kafka_ts", "machine_id", "payload", "reason",
        *[F.when(valid, F.col(c)).alias(c) for c in ("cluster", "distance", "threshold", "is_anomaly")],
        "model", "run_id",
        F.when(valid, F.lit("scored")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    both.write.mode("errorifexists").partitionBy("outcome").parquet(out)
    return f"{out}/outcome=scored", f"{out}/outcome=quarantine"


def score_plc_batch(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Rescore all stored PLC messages with a saved model; return the scored table."""
    t = SensorTables(spark, root)
    m = t.model(model)
    out = work_dir(spark, "score_plc_batch")
    rescore(t.plc_messages(), m, out)
    # The schema is given, so a table without any valid reading, or without any row, reads as empty.
    return spark.read.schema(SCORED_TABLE).parquet(out).where("outcome = 'scored'").select(*SCORED_COLUMNS)
