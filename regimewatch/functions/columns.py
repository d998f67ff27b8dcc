"""Column expressions: validity, distances and nearest-centre selection.

Everything here is a built-in Spark expression, so scoring stays inside
whole-stage code generation and never leaves the JVM.  Centres are small and
frozen for a run, so they are inlined as literals: scoring a reading is a
narrow projection with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from regimewatch.functions.schemas import FEATURES


def is_finite(c: Column) -> Column:
    """True when ``c`` is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(cols: Sequence[str] = FEATURES) -> Column:
    """True when every named column holds a finite double."""
    cond = None
    for name in cols:
        term = is_finite(F.col(name))
        cond = term if cond is None else cond & term
    return cond


def invalid_reason(cols: Sequence[str] = FEATURES) -> Column:
    """Why a reading cannot be scored, or null when it can.

    ``no_measurements`` when every measurement is null, ``missing_measurement``
    when some are, ``non_finite`` when none is null but one is NaN or infinite.
    """
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in cols)
    return (
        F.when(nulls == len(cols), F.lit("no_measurements"))
        .when(nulls > 0, F.lit("missing_measurement"))
        .when(~all_finite(cols), F.lit("non_finite"))
    )


def distance_to(center: Sequence[float], cols: Sequence[str] = FEATURES) -> Column:
    """Euclidean distance from the reading in ``cols`` to a literal centre.

    Squares are summed left to right in feature order, unrolled, so the
    expression is plain arithmetic that code generation compiles inline.
    """
    total = None
    for name, value in zip(cols, center):
        diff = F.col(name) - F.lit(float(value))
        term = diff * diff
        total = term if total is None else total + term
    return F.sqrt(total)


# Above this many centres the distance is built as one array expression of
# constant size instead of one unrolled term per centre.
UNROLL_LIMIT = 16


def _candidates(centers: Mapping[int, Sequence[float]], cols: Sequence[str]) -> Column:
    """Array of ``(distance, cluster)`` structs, one per centre."""
    if len(centers) <= UNROLL_LIMIT:
        return F.array(*[
            F.struct(distance_to(c, cols).alias("distance"), F.lit(int(k)).alias("cluster"))
            for k, c in sorted(centers.items())
        ])
    table = F.array(*[
        F.struct(F.lit(int(k)).alias("cluster"), F.array(*[F.lit(float(v)) for v in c]).alias("center"))
        for k, c in sorted(centers.items())
    ])
    reading = F.array(*[F.col(n) for n in cols])

    def one(entry):
        sq = F.zip_with(reading, entry["center"], lambda a, b: (a - b) * (a - b))
        total = F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(F.sqrt(total).alias("distance"), entry["cluster"].alias("cluster"))

    return F.transform(table, one)


def nearest(centers: Mapping[int, Sequence[float]], cols: Sequence[str] = FEATURES) -> Column:
    """Struct ``(distance, cluster)`` of the closest centre.

    Structs order by distance and then by cluster id, so an exact tie goes to
    the lowest id.  For a handful of centres this is ``least`` over unrolled
    arithmetic, which code generation compiles inline.  Callers pass only
    valid readings, since a null distance would sort first.
    """
    if len(centers) > UNROLL_LIMIT:
        return F.array_min(_candidates(centers, cols))
    items = [
        F.struct(distance_to(c, cols).alias("distance"), F.lit(int(k)).alias("cluster"))
        for k, c in sorted(centers.items())
    ]
    return items[0] if len(items) == 1 else F.least(*items)


def all_distances(centers: Mapping[int, Sequence[float]], cols: Sequence[str] = FEATURES) -> Column:
    """Array of ``(distance, cluster)`` structs for every centre, in id order."""
    return _candidates(centers, cols)


def nearest_two(centers: Mapping[int, Sequence[float]], cols: Sequence[str] = FEATURES) -> Column:
    """The two closest ``(distance, cluster)`` structs, closest first."""
    return F.slice(F.array_sort(_candidates(centers, cols)), 1, 2)


def lookup(key: Column, table: Mapping[int, float], default: float | None = 0.0) -> Column:
    """Literal lookup of ``table[key]``, with ``default`` when absent."""
    expr = None
    for k, v in sorted(table.items()):
        cond = key == F.lit(int(k))
        expr = F.when(cond, F.lit(float(v))) if expr is None else expr.when(cond, F.lit(float(v)))
    fallback = F.lit(default).cast("double")
    return fallback if expr is None else expr.otherwise(fallback)


def lenient_double(text: Column) -> Column:
    """JSON leaf text to double: numbers, quoted numeric text, else null.

    A bare non-numeric token such as NaN arrives wrapped in quotes when read as
    text, so surrounding quotes are removed before the cast.  The cast alone
    would also take number suffixes and hexadecimal digits ("1.5d", "0x1p3").
    """
    bare = F.regexp_replace(text, r'^"(.*)"$', "$1")
    number = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"
    return F.when(bare.rlike(number), bare.try_cast("double"))


def lenient_bigint(text: Column) -> Column:
    """JSON leaf text to bigint: integers or quoted decimal digits, else null."""
    digits = F.regexp_replace(text, '"', "")
    return F.when(text.rlike(r'^"?-?[0-9]+"?$'), digits.try_cast("bigint"))


def blank_text(text: Column) -> Column:
    """True for null text or text holding only JSON white space."""
    return text.isNull() | text.rlike(r"^[ \t\r\n]*$")
