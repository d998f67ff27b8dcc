"""Small tables that the tests build, odd rows included."""

from pyspark.sql import functions as F


def table(spark, rows, schema):
    """A DataFrame with extra columns whose names clash with those the operators use."""
    df = spark.createDataFrame(rows, schema)
    for name in ("kept", "words", "digest", "spans", "block", "n_words"):
        df = df.withColumn(name, F.lit("extra"))
    return df


def documents(spark, texts):
    """Documents numbered from 0, or given as (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return table(spark, rows, "doc_id long, text string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
