"""Decoding of JSON topic payloads and historical files into rows.

A payload decodes the way Spark's JSON reader treats one input record:

* null or blank text gives no row, and so does an empty array;
* a top-level array gives one row per element, numbered by ``msg_index``;
* an object gives one row (``msg_index`` 0); trailing text after it is ignored;
* text that does not parse, or a bare scalar, gives one row of nulls;
* a field of the wrong type becomes null, and unknown fields are ignored.

Decoding is a narrow projection (``from_json`` plus ``posexplode``), so it
runs where the records are, with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimewatch.functions.columns import blank_text, lenient_bigint, lenient_double
from regimewatch.functions.schemas import (
    FEATURES,
    HISTORY_MESSAGE,
    MACHINE_ID_FIELD,
    PI_FIELDS,
    PI_MESSAGE,
    PI_RENAMES,
    PLC_MESSAGE,
    READING_KEY,
    RECORD_KEY,
)

RECORD_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts")


def message_items(text: Column, parsed: Column, schema: T.StructType) -> Column:
    """The messages of a text that ``from_json`` parsed as an array; a null one if it could not."""
    return (F.when(blank_text(text), F.array().cast(T.ArrayType(schema)))
            .when(parsed.isNull(), F.array(F.lit(None).cast(schema))).otherwise(parsed))


def explode_messages(df: DataFrame, text_col: str, schema: T.StructType, keep: list[str],
                     outer: bool = False) -> DataFrame:
    """One row per message in ``text_col``, with ``msg_index`` and a ``msg`` struct.

    With ``outer``, a document that holds no message still gives one row,
    with a null ``msg_index``.
    """
    parsed = df.select(*keep, F.col(text_col).alias("_text"),
                       F.from_json(text_col, T.ArrayType(schema)).alias("_parsed"))
    explode = F.posexplode_outer if outer else F.posexplode
    return parsed.select(*keep, explode(message_items(F.col("_text"), F.col("_parsed"), schema)).alias("msg_index", "msg"))


def drop_replays(df: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Keep each record once: copies share the key and are identical."""
    return df.dropDuplicates(list(key))


def plc_decode(records: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Decoded PLC messages: record key, ``msg_index``, id and ``value`` struct."""
    keep = list(RECORD_COLUMNS) + ["msg_key"] + (["payload"] if keep_payload else [])
    exploded = explode_messages(records, "payload", PLC_MESSAGE, keep)
    return exploded.select(
        *RECORD_COLUMNS[:2], "msg_index", *keep[2:],
        F.col("msg").getField(MACHINE_ID_FIELD).alias("machine_id"),
        F.col("msg").getField("value").alias("value"),
    )


def plc_flatten(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Machine id plus the six measurements as top-level columns."""
    return decoded.select(
        *READING_KEY, "kafka_ts", *extra, "machine_id",
        *[F.col("value").getField(f).alias(f) for f in FEATURES],
    )


def pi_decode(records: DataFrame) -> DataFrame:
    """Decoded Pi messages with their original hyphenated field names."""
    keep = list(RECORD_COLUMNS) + ["msg_key"]
    exploded = explode_messages(records, "payload", PI_MESSAGE, keep)
    return exploded.select(
        *RECORD_COLUMNS[:2], "msg_index", *keep[2:],
        *[F.col("msg").getField(f).alias(f) for f in PI_FIELDS],
    )


def pi_normalize(decoded: DataFrame) -> DataFrame:
    """Rename the hyphenated Pi fields to lower snake case; values unchanged."""
    return decoded.select(
        *READING_KEY, "kafka_ts",
        *[F.col(f"`{f}`").alias(PI_RENAMES.get(f, f)) for f in PI_FIELDS],
    )


def history_scan(files: DataFrame) -> DataFrame:
    """One row per PLC message held in each historical file.

    Each file is one JSON document.  Values are read leniently, as training
    always has: quoted numeric text counts as a number, and a machine id may
    be quoted decimal digits.
    """
    exploded = explode_messages(files, "content", HISTORY_MESSAGE, ["path"])
    value = F.col("msg").getField("value")
    return exploded.select(
        "path", "msg_index",
        lenient_bigint(F.col("msg").getField(MACHINE_ID_FIELD)).alias("machine_id"),
        *[lenient_double(value.getField(f)).alias(f) for f in FEATURES],
    )


def history_counts(content: Column) -> tuple[Column, Column]:
    """How many rows ``history_scan`` gives for a file, and how many have six finite measurements."""
    items = message_items(content, F.from_json(content, T.ArrayType(HISTORY_MESSAGE)), HISTORY_MESSAGE)
    infinite = F.lit(float("inf"))
    finite = lambda leaf: F.abs(F.coalesce(lenient_double(leaf), infinite)) < infinite  # NaN is greater than any number
    whole = lambda m: reduce(Column.__and__, (finite(m["value"][f]) for f in FEATURES))
    return F.size(items).cast("long"), F.size(F.filter(items, whole)).cast("long")


def well_formed(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON value, give or take white space.

    Wrapping the text in brackets turns a single value into a one-element
    array, while a cut-short value or empty text does not.  With a further
    element before the closing bracket there must be two, which tells text
    that closes the array early.  The strict parser then refuses what JSON does
    not allow, such as single quotes, raw line breaks in strings, and NaN.
    """
    wrapped = lambda end: F.concat(F.lit("["), text, F.lit(end))
    elements = lambda end: F.json_array_length(wrapped(end))
    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2) & F.try_parse_json(wrapped("]")).isNotNull(), F.lit(False))
