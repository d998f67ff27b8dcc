"""Search for credentials in texts: known forms, and strings of high entropy.

Everything is a column expression over one document, so a search is a single
narrow pass.  Positions count characters (code points); ends are exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import bind, read_table, whole


@dataclass(frozen=True)
class Form:
    """A form of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Known forms, in the order in which spans with one start are listed.
FORMS = (
    Form("assign",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Form("access", r"AKIA[A-Z0-9]{14,}"),
    Form("hex", r"[0-9a-f]{16,}"),
)
#: Characters of an entropy window.
WINDOW = 20
#: A candidate for the entropy test: an unbroken string with room for one window.
CANDIDATE = Form("entropy", r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes, narrowest first, with the least entropy (bits a character) that marks a secret.
CLASSES = (("[0-9]+", math.inf), ("[0-9a-fA-F]+", 3.0), ("[A-Za-z0-9]+", 3.7), (".+", 3.9))
#: Candidates that are never secrets: words, words joined by signs, rulers, UUIDs.
ALLOWED = (
    r"[A-Za-z]+",
    r"/?[A-Za-z]*([/_=+-]+[A-Za-z]+|[/_=+-]+[0-9]{1,4})+[/_=+-]*",
    r"[/_=+-]+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
)

#: Matches that are measured in one go; a text with more is measured piece by piece.
RUN = 128

SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def find(text: Column, form: Form, rank: int, keep=None) -> Column:
    """The spans of a form: leftmost matches that do not overlap, then the test of length.

    The text between matches and the matches themselves, measured in turn,
    give the positions: first within runs of RUN matches, then, by the lengths
    of the runs before, within the text.  ``keep`` is a further test of the
    matched string.
    """
    pattern = F.lit(form.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, form.pattern, -1), F.char_length).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(form.group)).alias("value"),
    )
    start = lambda done, x: F.element_at(done, -1)["end"] + x["gap"]
    measure = lambda run: F.aggregate(
        run,
        F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("hit"),
                         F.lit("").alias("value"))),
        lambda done, x: F.concat(done, F.array(F.struct(
            start(done, x).alias("start"), (start(done, x) + F.char_length(x["hit"])).alias("end"),
            x["hit"].alias("hit"), x["value"].alias("value")))),
    )
    good = lambda run: F.filter(run, lambda x: (F.char_length(x["value"]) >= form.least) & (keep(x["hit"]) if keep else F.lit(True)))
    cut = lambda hits: F.transform(F.sequence(F.lit(0), F.size(hits), F.lit(RUN)), lambda i: measure(F.slice(hits, i + 1, RUN)))
    begins = lambda runs: F.aggregate(
        runs, F.array(F.lit(0)), lambda done, run: F.concat(done, F.array(F.element_at(done, -1) + F.element_at(run, -1)["end"])))
    place = lambda runs: bind(begins(runs), lambda begin: F.flatten(F.transform(runs, lambda run, i: F.transform(
        good(run), lambda x: F.struct(
            (F.get(begin, i) + x["start"]).alias("start"), F.lit(rank).alias("rank"), (F.get(begin, i) + x["end"]).alias("end"),
            F.lit(form.kind).alias("kind"))))))
    hits = F.filter(found, lambda x: x["hit"].isNotNull())
    return F.when(text.rlike(form.pattern), bind(bind(hits, cut), place)).otherwise(F.array().cast(SPAN))


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy (bits a character) of any window of the string.

    The window slides one character at a time.  Each step changes two counts
    and adjusts the sum of n log n by them alone; entropy is log w - sum / w.
    """
    def slide(chars: Column) -> Column:
        return bind(F.array_distinct(chars), lambda letters: run(chars, letters))

    def run(chars: Column, letters: Column) -> Column:
        first = F.transform(letters, lambda c: F.size(F.filter(F.slice(chars, 1, window), lambda x: x == c)))
        total = F.aggregate(first, F.lit(0.0), lambda s, n: s + _weight(n))
        return F.aggregate(
            F.slice(F.sequence(F.lit(0), F.size(chars)), window + 1, F.size(chars)),
            F.struct(first.alias("n"), total.alias("sum"), total.alias("least")),
            lambda s, i: F.when(i >= F.size(chars), s).otherwise(step(chars, letters, s, i)),
            lambda s: F.lit(math.log2(window)) - s["least"] / window,
        )

    def step(chars: Column, letters: Column, s: Column, i: Column) -> Column:
        into = F.array_position(letters, F.get(chars, i)).cast("int") - 1
        out = F.array_position(letters, F.get(chars, i - window)).cast("int") - 1
        n_in, n_out = F.get(s["n"], into), F.get(s["n"], out)
        total = F.when(into == out, s["sum"]).otherwise(
            s["sum"] + _weight(n_in + 1) - _weight(n_in) + _weight(n_out - 1) - _weight(n_out))
        counts = F.transform(s["n"], lambda n, k: n + (k == into).cast("int") - (k == out).cast("int"))
        return F.struct(counts.alias("n"), total.alias("sum"), F.least(s["least"], total).alias("least"))

    return bind(F.split(string, ""), slide)


def looks_random(string: Column) -> Column:
    """Whether a candidate is outside the allow-list and above the entropy of its character class."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(f"^(?:{pattern})$")
    limit = F.lit(math.inf)
    for pattern, least in reversed(CLASSES):
        limit = F.when(string.rlike(f"^{pattern}$"), F.lit(least)).otherwise(limit)
    return F.when(allowed, False).otherwise(peak_entropy(string) >= limit)


def secret_spans(text: Column) -> Column:
    """All spans of a text as (start, rank, end, kind), by start, then by kind."""
    known = [find(text, form, rank) for rank, form in enumerate(FORMS)]
    return F.array_sort(F.concat(*known, find(text, CANDIDATE, len(FORMS), looks_random)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of (doc_id, text); null and empty texts hold none."""
    return docs.select("doc_id", whole("text").alias("text")).select("doc_id", secret_spans(F.col("text")).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts of the known forms."""
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda x: x["rank"] < len(FORMS))
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(of(form.kind) for form in FORMS),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )
