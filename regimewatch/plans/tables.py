"""Named tables of a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regimewatch.operators.catalog import Model, load_model
from regimewatch.sources import tables as src

DEFAULT_MODEL = "plc_regimes_k3"


@dataclass(frozen=True)
class SensorTables:
    """The sensor tables under ``root``, each stored as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def plc_messages(self) -> DataFrame:
        return src.read_topic_table(self.spark, self.path("plc_messages"), spread=True)

    def pi_messages(self) -> DataFrame:
        return src.read_topic_table(self.spark, self.path("pi_messages"), spread=True)

    def history_files(self) -> DataFrame:
        return src.read_history_table(self.spark, self.path("history_files"), spread=True)

    def centers(self) -> DataFrame:
        return src.read_centers(self.spark, self.path("regime_centers"))

    def limits(self) -> DataFrame:
        return src.read_limits(self.spark, self.path("regime_limits"))

    def model(self, name: str = DEFAULT_MODEL, with_limits: bool = True, check_runs: bool = True) -> Model:
        return load_model(self.centers(), self.limits() if with_limits else None, name, check_runs)
