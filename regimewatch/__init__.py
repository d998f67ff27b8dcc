"""Anomaly detection for machine sensor telemetry on Apache Spark.

PLC readings (six measurements per machine) are decoded from JSON topic
records or historical files, grouped into operating regimes with k-means,
and flagged when they sit farther from their nearest regime centre than a
multiple of that regime's mean training distance.  Raspberry Pi environment
readings are decoded, renamed and stored alongside.

Every job is a plain DataFrame transformation so that the same code runs as a
batch job, inside a Structured Streaming micro-batch, and on any cluster size.
"""

from regimewatch.functions.schemas import FEATURES

__all__ = ["FEATURES"]
