"""Reusable column expressions.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Weekday labels in Spark's dayofweek numbering, 1 = Sunday to 7 = Saturday.
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: Column | str) -> Column:
    """Product code key: leading and trailing U+0020 spaces removed, then upper-cased.

    Spark's ``trim`` removes only the space character, so tabs and other white
    space stay part of the code.
    """
    return F.upper(F.trim(_col(c)))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def lower_quantile(column: str, q: float) -> Column:
    """Exact discrete quantile: the ceil(q x n)-th smallest non-null value.

    For q = 0.5 this is the lower median (of 10 and 20 it is 10). Spark keeps a
    count per distinct value for each group, which suits per-product day series
    whose length is bounded by the calendar.
    """
    return F.expr(f"percentile_disc({float(q)!r}) WITHIN GROUP (ORDER BY `{column}`)")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half up on the decimal digits of the value, so that 0.5025 gives 0.503."""
    return F.round(_col(c).cast("double"), digits)


# Money is summed in steps of 2^30 millionths, in millionths, and in millionths of a millionth.
_MILLION = 1e6
_STEP = float(1 << 30)


def exact_sum(c: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of money values that does not depend on row order, as a double.

    A value is split into whole numbers that add up without rounding: its
    millionths, in two parts, and what a millionth leaves over, unless that is
    only the rounding of the value itself. No value is an error: above 10^300 the
    sum is infinite. Sums are exact below 10^19; beyond, as with plain sums, the
    last digits may differ. ``window`` makes it a running or window sum.
    """
    parts = [F.sum(part) for part in exact_parts(c)]
    return from_parts(*(parts if window is None else [part.over(window) for part in parts]))


def exact_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """The three parts of a money value that :func:`exact_sum` adds up."""
    millionths = _col(c).cast("double") * _MILLION
    finite = F.abs(millionths) < 1e306
    scaled = F.when(finite, millionths)
    units = F.rint(scaled)
    low = units % _STEP
    rest = F.when(F.abs(scaled - units) > F.abs(units) * 2.0**-50, F.rint((scaled - units) * _MILLION)).otherwise(F.lit(0.0))
    return F.when(finite, units - low).otherwise(millionths), low.cast("long"), F.when(finite, rest).cast("long")


def from_parts(high: Column, low: Column, rest: Column) -> Column:
    """The money value that summed parts stand for."""
    zero = F.lit(0)
    return (high + F.coalesce(low, zero)) / _MILLION + F.coalesce(rest, zero) / (_MILLION * _MILLION)


def exact_mean(c: Column | str) -> Column:
    """Mean of money values from the exact sum and the count of non-NULL values."""
    return exact_sum(c) / F.count(_col(c))


def clip(c: Column | str, low: float, high: float) -> Column:
    """Clip into [low, high]; a NULL input stays NULL."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(low), F.least(F.lit(high), x)))


def keyed_unit(key: Column | str, seed: int) -> Column:
    """A repeatable pseudo-random number in [0, 1) that depends only on the key.

    The first eight hex digits of md5('<seed>:<key>') are read as an unsigned
    32-bit integer and divided by 2^32. Unlike ``rand(seed)`` the value does not
    change with partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def weekday_label(dow: Column | str) -> Column:
    """'Sun' to 'Sat' for dayofweek values 1 to 7; NULL otherwise."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    d = _col(dow)
    return F.when(d.between(1, 7), F.element_at(labels, d.cast("int")))


def file_date(file_name: Column | str) -> Column:
    """The yyyy-MM-dd date embedded in a daily file name, or NULL if there is none."""
    text = F.regexp_extract(_col(file_name), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit("yyyy-MM-dd")).cast("date")


def bounded_broadcast(df, max_rows: int):
    """``broadcast(df)`` when df has at most max_rows rows, else df unhinted.

    For small dimension frames (run schedules, a handful of days) whose size
    is bounded by the calendar rather than by the data. The count is one cheap
    job over the small frame; past the bound Spark picks its own join strategy.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
