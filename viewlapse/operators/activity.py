"""Daily partial sums per user, from which trailing features and churn labels are added up.

Every cutoff lies whole days before the latest session time ``T``, so a session's
age in whole days decides each window it belongs to, for any horizon. The
log is therefore reduced once, to one row per user, day of age and calendar date (and category, where one is asked for).
Its columns are sums, counts and extremes, so rows can be merged in any
grouping: trailing windows, horizons and snapshots all read the same small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.functions import days, entropy_from_counts, safe_share, whole_days_between
from viewlapse.operators.vocabulary import ShareVocabulary

RATES = ("watch_ratio", "completion_rate")
CATEGORIES = ("genre_primary", "device_type")
ROWS_PER_TASK = 500_000


def with_age(sessions: DataFrame, time_col: str = "watch_date", last_date: str | None = None) -> DataFrame:
    """Add ``last_date`` (the latest session time) and ``age_days`` (whole days from the session to it).

    Pass ``last_date`` when it is known already: else the sessions are read twice.
    """
    kind = sessions.schema[time_col].dataType
    if last_date is None:
        sessions = sessions.crossJoin(F.broadcast(sessions.agg(F.max(time_col).alias("last_date"))))
    else:
        sessions = sessions.withColumn("last_date", F.lit(last_date).cast(kind))
    return sessions.withColumn("age_days", whole_days_between(time_col, "last_date"))


def deal_by_day(aged: DataFrame, rows: int) -> DataFrame:
    """``aged``, which has about ``rows`` rows, dealt by user and day in parts of bounded size.

    For a whole log: :func:`daily_activity` then needs no other shuffle, and the memory of its tasks doesn't grow with the log.
    """
    return aged.repartition(_parts(aged, rows), "user_id", "age_days")


def deal_by_user(activity: DataFrame, rows: int) -> DataFrame:
    """``activity`` of about ``rows`` sessions, dealt by user in parts of bounded size.

    For many periods: :func:`period_behaviour` repeats each row for every period it belongs to, and then adds the
    copies up where they are instead of shuffling them. A user has at most two rows a day, however many sessions.
    """
    return activity.repartition(_parts(activity, rows), "user_id")


def _parts(df: DataFrame, rows: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def daily_activity(aged: DataFrame, by: Sequence[str] = (), time_col: str = "watch_date") -> DataFrame:
    """One row per user, day of age, calendar date and value of the ``by`` columns, with mergeable sums.

    ``aged`` comes from :func:`with_age` and holds distinct sessions. Columns: ``active_date``, ``sessions``, ``last_watch``, ``watch_minutes``
    (NULL when none are known) and for each rate of ``RATES`` that the input has ``<rate>_total`` and ``<rate>_known``.
    """
    t = F.col(time_col)
    rates = [c for r in RATES if r in aged.columns for c in (F.sum(r).alias(f"{r}_total"), F.count(r).alias(f"{r}_known"))]
    return aged.groupBy("last_date", "user_id", "age_days", F.to_date(t).alias("active_date"), *by).agg(
        F.count(F.lit(1)).alias("sessions"), F.max(t).alias("last_watch"), F.sum("watch_duration_minutes").alias("watch_minutes"), *rates)


def at_horizons(activity: DataFrame, horizons: Sequence[int], window_days: int = settings.FEATURE_WINDOW_DAYS) -> DataFrame:
    """Each row once for every horizon whose feature or label window holds it.

    Adds ``horizon_days`` and ``before_cutoff``, the whole days from the session to the cutoff: negative in the label window.
    """
    reached = F.filter(F.array(*[F.lit(int(h)) for h in horizons]), lambda h: F.col("age_days") < h + window_days)
    return (activity.withColumn("horizon_days", F.explode(reached))
            .withColumn("before_cutoff", F.col("age_days") - F.col("horizon_days")))


def _sum_if(condition: Column) -> Column:
    """How many sessions the rows that fulfil ``condition`` stand for."""
    return F.coalesce(F.sum(F.when(condition, F.col("sessions"))), F.lit(0)).cast("bigint")


def churn_labels(activity: DataFrame, horizons: Sequence[int], window_days: int = settings.FEATURE_WINDOW_DAYS) -> DataFrame:
    """``horizon_days, user_id, sessions_in_horizon, churn`` for everyone with a session in the horizon's feature window.

    A user churns when no session follows the cutoff. Users seen only after it get no row.
    """
    return (at_horizons(activity, horizons, window_days).groupBy("horizon_days", "user_id")
            .agg(F.max("before_cutoff").alias("_oldest"), _sum_if(F.col("before_cutoff") < 0).alias("sessions_in_horizon"))
            .where("_oldest >= 0")
            .select("horizon_days", "user_id", "sessions_in_horizon", (F.col("sessions_in_horizon") == 0).cast("int").alias("churn")))


def _gap_stats(dates: Column) -> tuple[Column, Column]:
    """Mean and population deviation of the day gaps between sorted distinct dates; 0 for fewer than two."""
    later = F.slice(dates, 2, F.greatest(F.size(dates) - 1, F.lit(1)))
    gaps = F.zip_with(later, F.slice(dates, 1, F.size(later)), lambda a, b: F.datediff(a, b).cast("double"))
    count = F.size(gaps).cast("double")
    mean = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap) / count
    spread = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + (gap - mean) * (gap - mean)) / count
    several = F.size(dates) > 1
    return F.when(several, mean).otherwise(0.0), F.when(several, F.sqrt(spread)).otherwise(0.0)


def trailing_behaviour(activity: DataFrame, horizons: Sequence[int], windows: Sequence[int] = settings.TRAILING_WINDOWS,
                       vocabulary: ShareVocabulary | None = None, window_days: int = settings.FEATURE_WINDOW_DAYS) -> DataFrame:
    """Behaviour up to the cutoff and the label after it, one row per horizon and user with a session in the feature window.

    Columns: ``cutoff``, ``last_watch``, ``recency_days``; for each trailing window ``sessions_<d>d``, ``watch_minutes_<d>d`` and the means of
    the rates; weekday entropy, weekend share and day gaps; with a
    ``vocabulary`` (the activity must then be split by ``CATEGORIES``) the shares of
    its genres and devices; ``sessions_in_horizon`` and ``churn``. Measures without data are NULL. A share column is
    NULL at a horizon that doesn't have its category among the most frequent.
    """
    rows = at_horizons(activity, horizons, window_days)
    before = F.col("before_cutoff")
    feature = before >= 0
    aggregates = [F.max("last_date").alias("_last"), F.min(F.when(feature, before)).alias("recency_days"), F.max(F.when(feature, F.col("last_watch"))).alias("last_watch"),
                  _sum_if(before < 0).alias("sessions_in_horizon"),
                  F.array(*[_sum_if(feature & (F.weekday("active_date") == k)) for k in range(7)]).alias("_weekdays"),
                  F.array_sort(F.collect_set(F.when(feature, F.col("active_date")))).alias("_dates")]
    trailing = []
    for d in windows:
        inside = feature & (before < d)
        trailing += [_sum_if(inside).alias(f"sessions_{d}d"), F.sum(F.when(inside, F.col("watch_minutes"))).alias(f"watch_minutes_{d}d")]
        trailing += [F.try_divide(F.sum(F.when(inside, F.col(f"{r}_total"))), F.sum(F.when(inside, F.col(f"{r}_known")))).alias(f"avg_{r}_{d}d")
                     for r in RATES if f"{r}_total" in activity.columns]
    shares: dict[str, Column] = {}
    if vocabulary:
        for kind in vocabulary.kinds:
            aggregates.append(_sum_if(feature & F.col(kind).isNotNull()).alias(f"_{kind}"))
            aggregates += [_sum_if(feature & (F.col(kind) == value)).alias(f"_{kind}_{i}") for i, value in enumerate(vocabulary.columns(kind))]
            shares |= _shares(vocabulary, kind)
    users = rows.groupBy("horizon_days", "user_id").agg(*aggregates, *trailing).where(F.col("recency_days").isNotNull())
    weekdays = F.col("_weekdays")
    gap_mean, gap_deviation = _gap_stats(F.col("_dates"))
    names = [name for name in users.columns if name.startswith(("sessions_", "watch_minutes_", "avg_")) and name != "sessions_in_horizon"]
    total = F.aggregate(weekdays, F.lit(0).cast("bigint"), lambda made, n: made + n)
    return users.select(
        "horizon_days", "user_id", (F.col("_last") - days(F.col("horizon_days"))).alias("cutoff"), "last_watch", "recency_days", *names, entropy_from_counts(weekdays).alias(f"dow_entropy_{window_days}d"),
        safe_share(weekdays[5] + weekdays[6], total).alias(f"weekend_share_{window_days}d"), gap_mean.alias(f"gap_mean_days_{window_days}d"),
        gap_deviation.alias(f"gap_std_days_{window_days}d"), *[share.alias(name) for name, share in shares.items()],
        "sessions_in_horizon", (F.col("sessions_in_horizon") == 0).cast("int").alias("churn"))


def _shares(vocabulary: ShareVocabulary, kind: str) -> dict[str, Column]:
    """The share columns of one kind of category, and what its most frequent ones make together."""
    total, counts, out = F.col(f"_{kind}"), {}, {}
    for i, (value, name) in enumerate(vocabulary.columns(kind).items()):
        listed = F.col("horizon_days").isin([h for h, top in vocabulary.top[kind].items() if value in top])
        counts[value] = F.when(listed, F.col(f"_{kind}_{i}")).otherwise(0)
        out[name] = F.when(listed, safe_share(f"_{kind}_{i}", total))
    together = safe_share(sum(counts.values(), F.lit(0)), total)
    if kind == "genre_primary":
        out["genre_share_other"] = F.when(total > 0, F.greatest(F.lit(0.0), 1.0 - together)).otherwise(1.0)
    else:
        out["device_share_sum_top"] = together
    return out


def period_behaviour(activity: DataFrame, first: int, last: int | Column, step: int = settings.HORIZON_DAYS,
                     window: int = settings.FEATURE_WINDOW_DAYS, trailing: Sequence[int] = settings.TRAILING_WINDOWS) -> DataFrame:
    """Behaviour at successive cutoffs: one row per period ``first..last`` and user with a session in the ``window`` days up to its cutoff.

    Period ``k`` has its cutoff ``step`` times ``k`` days before the latest session time. Columns: ``period, cutoff,
    user_id, recency_days, sessions_<N>d`` for each trailing window,
    ``watch_minutes_<window>d`` (NULL when no minutes are known) and ``churn``: 1 without a
    session in the ``step`` days after the cutoff. Period 0 ends at the latest
    session, so its ``churn`` is not known yet and NULL.
    """
    age = F.col("age_days")
    since = F.greatest(F.lit(first), (F.floor((age - window) / step) + 1).cast("int"))
    until = F.least(last if isinstance(last, Column) else F.lit(last), (F.floor(age / step) + 1).cast("int"))
    before = F.col("before_cutoff")
    rows = (activity.where(since <= until).withColumn("period", F.explode(F.sequence(since, until)))
            .withColumn("before_cutoff", age - step * F.col("period")))
    users = rows.groupBy("period", "last_date", "user_id").agg(
        F.min(F.when(before >= 0, before)).alias("recency_days"),
        *[_sum_if((before >= 0) & (before < n)).alias(f"sessions_{n}d") for n in trailing],
        F.sum(F.when(before >= 0, F.col("watch_minutes"))).alias(f"watch_minutes_{window}d"), _sum_if(before < 0).alias("_after"))
    churn = F.when(F.col("period") > 0, (F.col("_after") == 0).cast("int"))
    return users.where(F.col("recency_days").isNotNull()).select(
        "period", (F.col("last_date") - days(step * F.col("period"))).alias("cutoff"), "user_id", "recency_days",
        *[f"sessions_{n}d" for n in trailing], f"watch_minutes_{window}d", churn.alias("churn"))
