"""The fields that historical files hold, with their types and spread.

Training reads fixed fields.  A renamed measurement or one that changed its
type would silently become null, and this report shows it first.  Objects are
opened level by level, as deep as the files go.  After each level only distinct
(file, field, type) rows are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimewatch.functions.schemas import FEATURES, MACHINE_ID_FIELD
from regimewatch.session import work_dir

EXPECTED = (MACHINE_ID_FIELD, "value", *(f"value.{f}" for f in FEATURES))


def json_type(value: Column) -> Column:
    """The JSON type of a variant."""
    text = F.to_json(value)
    return (F.when(F.is_variant_null(value), "null").when(text.startswith("{"), "object").when(text.startswith("["), "array")
            .when(text.startswith('"'), "string").when(text.isin("true", "false"), "boolean").otherwise("number"))


def file_messages(files: DataFrame) -> DataFrame:
    """(path, message) for each object that is a file's first value or an element of that value."""
    value = F.try_parse_json("content")
    elements = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    return files.select("path", F.explode(elements).alias("message")).where(json_type(F.col("message")) == "object")


def _opened(objects: DataFrame) -> DataFrame:
    """(path, field, value): the fields of (path, prefix, object)."""
    fields = F.try_variant_get("object", "$", "map<string,variant>")
    return objects.select("path", "prefix", F.explode(fields).alias("name", "value")).select(
        "path", F.concat("prefix", "name").alias("field"), "value")


def missing_measurements(messages: DataFrame) -> DataFrame:
    """(field, replaces) for fields in ``value`` that are no measurement.

    ``replaces`` is the measurement that is missing or null in every message
    with the field, if there is exactly one.
    """
    value = F.try_variant_get("message", "$.value", "map<string,variant>")
    bit = lambda k, name: F.when(F.col("v")[name].isNull() | F.is_variant_null(F.col("v")[name]), 1 << k).otherwise(0)
    lacking = reduce(Column.__add__, (bit(k, name) for k, name in enumerate(FEATURES)))
    found = messages.select(value.alias("v")).select(F.explode(F.map_keys("v")).alias("name"), lacking.alias("lacking"))
    always = found.where(~F.col("name").isin(*FEATURES)).groupBy("name").agg(F.bit_and("lacking").alias("lacking"))
    names = reduce(lambda c, k: c.when(F.col("lacking") == 1 << k, FEATURES[k]), range(1, len(FEATURES)), F.when(F.col("lacking") == 1, FEATURES[0]))
    return always.select(F.concat(F.lit("value."), "name").alias("field"), names.alias("replaces"))


def field_report(files: DataFrame) -> DataFrame:
    """One row per field of the messages in (path, content), at any depth of nested objects.

    Fields are named with those around them (``value.speed``).  ``share`` is
    the share of the files with messages that hold the field.  Files that are
    no JSON give nothing.
    """
    spark = files.sparkSession
    messages = file_messages(files)
    objects, levels = messages.select("path", F.lit("").alias("prefix"), F.col("message").alias("object")), []
    while True:
        path = work_dir(spark, "fields")
        _opened(objects).write.parquet(path)
        opened = spark.read.parquet(path)
        kind = json_type(F.col("value"))
        levels.append(opened.select("path", "field", kind.alias("type")).distinct())
        inner = opened.where(kind == "object")
        if inner.isEmpty():
            break
        objects = inner.select("path", F.concat("field", F.lit(".")).alias("prefix"), F.col("value").alias("object"))
    per_file = reduce(DataFrame.union, levels).groupBy("field", "path").agg(F.collect_set("type").alias("types"))
    total = messages.select(F.count_distinct("path")).scalar()
    found = per_file.groupBy("field").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
                                          F.count(F.lit(1)).alias("files"))
    return found.join(missing_measurements(messages), "field", "left").select(
        "field", "types", "files", (F.col("files") / total).alias("share"), F.col("field").isin(*EXPECTED).alias("expected"), "replaces")
