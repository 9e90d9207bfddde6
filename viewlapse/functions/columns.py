"""Column expressions. All run inside the JVM and keep whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlapse import settings

# A decimal number, optionally signed and with an exponent, as plain text.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading or trailing whitespace, Unicode spaces included.
_EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A double column with NaN turned into NULL.

    Spark orders NaN above every number, so ``NaN > 3`` is true; measures are
    cleaned with this before any range check.
    """
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def days(n) -> Column:
    """A day-time interval of ``n`` days (``n`` a number or a column)."""
    return F.make_dt_interval(n if isinstance(n, Column) else F.lit(n))


def in_window(t, start, end) -> Column:
    """``start < t <= end``: the half-open windows used for features and labels."""
    t = _col(t)
    return (t > start) & (t <= end)


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward zero.

    23:00 to 01:00 the next day is 0 days, unlike ``datediff``.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("int")


def clip(c, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to ``[lo, hi]`` keeping NULL (``greatest`` would skip NULL)."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(out)
    return out


def safe_share(part, total) -> Column:
    """``part / total`` as a double, 0 when either is 0 or missing."""
    part, total = _col(part), _col(total)
    return F.coalesce(F.try_divide(part.cast("double"), total.cast("double")), F.lit(0.0))


def flag_to_int(c, true_words: Sequence[str] = settings.TRUE_WORDS) -> Column:
    """Normalise an own-production flag stored as free text to an integer.

    NULL gives 0. Text that, trimmed, reads as a finite number gives that
    number truncated toward zero and not clamped ("2" is 2, "0.7" is 0,
    "-1" is -1). Other text gives 1 when, trimmed and lower-cased, it is one
    of ``true_words``, else 0; so "inf" and "unknown" give 0.
    """
    text = F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE_PATTERN, "")
    as_number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    finite = as_number.isNotNull() & ~F.isnan(as_number) & (F.abs(as_number) != F.lit(float("inf")))
    word = F.when(F.lower(text).isin(list(true_words)), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return (F.when(_col(c).isNull(), F.lit(0).cast("bigint"))
            .when(finite, as_number.try_cast("bigint"))
            .otherwise(word))


def entropy_from_counts(counts: Column) -> Column:
    """Shannon entropy in nats of an array of non-negative counts.

    Zero counts are skipped; an empty or all-zero array gives 0.
    """
    total = F.aggregate(counts, F.lit(0.0), lambda acc, n: acc + n.cast("double"))
    terms = F.aggregate(
        counts, F.lit(0.0),
        lambda acc, n: acc + F.when(n > 0, -(n / total) * F.log(n / total)).otherwise(F.lit(0.0)),
    )
    return F.when(total > 0, terms + F.lit(0.0)).otherwise(F.lit(0.0))
