"""Benchmark decontamination by winnowed fingerprints.

Documents and benchmark items are cut into words.  Of every ``WINDOW - GRAM + 1``
consecutive word n-grams, only the one with the smallest hash is kept, so any
shared run of ``WINDOW`` words has a fingerprint in common.  Fingerprints are
joined and each match is extended word by word; only runs of a whole window
count, so chance matches of hashes drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import bind, lower_ascii, read_table, whole

#: Words of a shared run that counts, and of a fingerprinted n-gram.
WINDOW, GRAM = 10, 5
#: ASCII letters, digits and all non-ASCII characters make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Fingerprints of items up to this number are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(whole(text)), F.lit(WORD), F.lit(0))


def _places(words: Column, length: int) -> Column:
    """The 1-based starts of all runs of so many words."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(
        F.array().cast("array<int>"))


def winnow(words: Column) -> Column:
    """The kept n-grams as longs: the hash in the upper half, the 1-based place in the lower.

    A minimum over such longs is the leftmost n-gram with the smallest hash.
    """
    span = WINDOW - GRAM + 1
    grams = F.transform(_places(words, GRAM), lambda i: F.shiftleft(
        F.hash(F.slice(words, i, GRAM)).cast("long"), 32).bitwiseOR(i.cast("long")))
    return bind(grams, lambda g: F.array_distinct(
        F.transform(_places(g, span), lambda i: F.array_min(F.slice(g, i, span)))))


def _marked(rows: DataFrame, *kept: str) -> DataFrame:
    """One row per fingerprint, with the words just before it (nearest first) and after it."""
    side = WINDOW - GRAM
    at = F.col("mark").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    first = F.greatest(at - side, F.lit(1))
    return rows.select(*kept, "words", F.explode(winnow(F.col("words"))).alias("mark")).select(
        *kept, at.alias("at"), F.shiftright("mark", 32).cast("int").alias("print"),
        F.slice("words", at, GRAM).alias("gram"),
        F.reverse(F.slice("words", first, at - first)).alias("before"),
        F.slice("words", at + GRAM, side).alias("after"),
    )


def _agree(a: str, b: str) -> Column:
    """How many leading words two short arrays share."""
    differ = F.transform(F.sequence(F.lit(0), F.lit(WINDOW - GRAM - 1)),
                         lambda i: F.coalesce(F.get(a, i) == F.get(b, i), F.lit(False)))
    first = F.array_position(differ, F.lit(False)).cast("int")
    return F.when(first == 0, WINDOW - GRAM).otherwise(first - 1)


def _joined(docs: DataFrame, items: DataFrame, on: list[str]) -> DataFrame:
    """Join with the items' side broadcast if it is small, and by a shuffle if not."""
    small = items.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(items) if small else items.hint("merge"), on)


def shared_runs(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end): runs of document words that a benchmark item also has.

    ``docs`` has (doc_id, text), ``items`` (item_id, text).  A run holds whole
    windows of ``WINDOW`` words; an item with fewer words is a window of its
    own.  Null texts and items without words share nothing.  Repeated items
    each get their runs.
    """
    docs = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    items = items.select("item_id", words_of(F.col("text")).alias("words"))
    theirs = _marked(items, "item_id").select("item_id", "print", *(F.col(c).alias(f"item_{c}") for c in ("gram", "before", "after")))
    left, right = _agree("before", "item_before"), _agree("after", "item_after")
    runs = (_joined(_marked(docs, "doc_id"), theirs, ["print"]).where(F.col("gram") == F.col("item_gram"))
            .select("doc_id", "item_id", "at", left.alias("l"), right.alias("r"))
            .where(F.col("l") + F.col("r") + GRAM >= WINDOW)
            .select("doc_id", "item_id", (F.col("at") - F.col("l")).alias("start"), (F.col("at") + GRAM + F.col("r")).alias("end")))
    short = items.where((F.size("words") > 0) & (F.size("words") < WINDOW)).select(
        "item_id", F.col("words").alias("run"), F.size("words").alias("length"))
    for length in sorted(r.length for r in short.select("length").distinct().collect()):  # at most WINDOW - 1
        places = docs.select("doc_id", "words", F.explode(_places(F.col("words"), length)).alias("start")).select(
            "doc_id", "start", F.slice("words", F.col("start"), length).alias("run"))
        runs = runs.union(_joined(places, short.where(F.col("length") == length), ["run"]).select(
            "doc_id", "item_id", "start", F.col("start") + length))
    return runs


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: n_words, the words inside shared runs (n_hit) and the item_ids they come from."""
    runs = shared_runs(docs, items).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("runs"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    hit = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["end"] - 1))))
    found = runs.select(F.col("doc_id").alias("hit_id"), F.size(hit).cast("long").alias("n_hit"), F.array_sort("items").alias("items"))
    lengths = docs.select("doc_id", F.regexp_count(whole("text"), F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"))
    return lengths.join(found, F.col("doc_id") == F.col("hit_id"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
