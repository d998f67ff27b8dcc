"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def spaced_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text between ASCII white space, with A-Z in lower case; none for null."""
    return (text or b"").translate(_LOWER).split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole(text: str | Column) -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character, accented letters too, as it is."""
    return F.translate(text, UPPER, LOWER)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
