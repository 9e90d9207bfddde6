"""Per-user behaviour features over the feature window.

Sessions arrive with their horizon bounds attached (see
``operators.windows.attach_bounds``). Almost every feature is a conditional
aggregate over the same ``groupBy(horizon_days, user_id)``, so one shuffle
on the user key serves recency, trailing counts, minutes, engagement,
weekday mix, activity gaps, diversity, top-category shares and the label.
Catalyst drops the aggregates a caller does not select.

Only per-category distributions (entropy, favourites) need a second,
``(user, category)`` aggregate, whose size is bounded by the category
vocabulary per user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.functions import days, entropy_from_counts, safe_share, whole_days_between

USER_KEYS = ("horizon_days", "user_id")


def _in_last(d: int) -> Column:
    return F.col("in_feature") & (F.col("watch_date") > F.col("cutoff") - days(d))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _gap_stats(dates: Column) -> tuple[Column, Column]:
    """Mean and population deviation of day gaps between sorted distinct dates."""
    n = F.size(dates)
    gaps = F.zip_with(F.slice(dates, 2, n), F.slice(dates, 1, F.greatest(n - 1, F.lit(0))),
                      lambda a, b: F.datediff(a, b).cast("double"))
    count = (n - 1).cast("double")
    mean = F.aggregate(gaps, F.lit(0.0), lambda acc, g: acc + g) / count
    var = F.aggregate(gaps, F.lit(0.0), lambda acc, g: acc + (g - mean) * (g - mean)) / count
    return (F.when(n > 1, mean).otherwise(F.lit(0.0)),
            F.when(n > 1, F.sqrt(var)).otherwise(F.lit(0.0)))


def share_column_names(prefix: str, values: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    """One column name ``prefix + value`` for each value.

    Spark ignores case in names and reads a dot as a field, so dots become
    underscores, and a name that a fixed column or an earlier value has
    already gets the first free number from 2 as a suffix.
    """
    taken = {r.lower() for r in reserved}
    names = []
    for value in values:
        name = base = f"{prefix}{value}".replace(".", "_").replace("`", "_")
        number = 2
        while name.lower() in taken:
            name, number = f"{base}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    return names


def behaviour_aggregates(columns: Sequence[str], windows: Sequence[int] = settings.TRAILING_WINDOWS,
                         genre_vocab: Sequence[str] = (), device_vocab: Sequence[str] = (),
                         genre_col: str = "genre_primary", device_col: str = "device_type",
                         title_col: str = "title") -> list[Column]:
    """The aggregate expressions behind :func:`user_behaviour`, limited to the
    measures present in ``columns``."""
    have = set(columns)

    def when_has(name: str, expr):
        return expr if name in have else F.lit(None).cast("double")

    t = F.col("watch_date")
    feat = F.col("in_feature")
    aggs = [
        _count_if(feat).alias("_n_feature"),
        F.max(F.when(feat, t)).alias("last_watch"),
        F.max("cutoff").alias("_cutoff"),
        _count_if(F.col("in_label")).alias("sessions_in_horizon"),
    ]
    for d in windows:
        cond = _in_last(d)
        aggs += [
            _count_if(cond).alias(f"sessions_{d}d"),
            F.sum(F.when(cond, F.col("watch_duration_minutes"))).alias(f"watch_minutes_{d}d"),
            F.avg(F.when(cond, when_has("watch_ratio", F.col("watch_ratio")))).alias(f"avg_watch_ratio_{d}d"),
            F.avg(F.when(cond, when_has("completion_rate", F.col("completion_rate"))))
            .alias(f"avg_completion_rate_{d}d"),
        ]
    wd = F.weekday(t)
    aggs += [_count_if(feat & (wd == k)).alias(f"_dow_{k}") for k in range(7)]
    aggs.append(F.array_sort(F.collect_set(F.when(feat, F.to_date(t)))).alias("_active_dates"))
    for name, c in (("titles", title_col), ("genres", genre_col), ("devices", device_col)):
        expr = F.count_distinct(F.when(feat, F.col(c))) if c in have else F.lit(0).cast("bigint")
        aggs.append(expr.alias(f"unique_{name}"))
    for name, c in (("_n_genred", genre_col), ("_n_deviced", device_col)):
        expr = _count_if(feat & F.col(c).isNotNull()) if c in have else F.lit(0).cast("bigint")
        aggs.append(expr.alias(name))
    aggs += [_count_if(feat & (F.col(genre_col) == v)).alias(f"_g_{i}") for i, v in enumerate(genre_vocab)]
    aggs += [_count_if(feat & (F.col(device_col) == v)).alias(f"_d_{i}") for i, v in enumerate(device_vocab)]
    return aggs


def user_behaviour(windowed: DataFrame, windows: Sequence[int] = settings.TRAILING_WINDOWS,
                   genre_vocab: Sequence[str] = (), device_vocab: Sequence[str] = (),
                   keys: Sequence[str] = USER_KEYS, genre_col: str = "genre_primary",
                   device_col: str = "device_type", title_col: str = "title",
                   window_days: int = settings.FEATURE_WINDOW_DAYS) -> DataFrame:
    """One row per (horizon, user) with a session in the feature window.

    Columns: ``last_watch``, ``recency_days``; per trailing window ``d``:
    ``sessions_{d}d``, ``watch_minutes_{d}d``, ``avg_watch_ratio_{d}d``,
    ``avg_completion_rate_{d}d``; ``dow_entropy_30d``,
    ``weekend_share_30d``, ``gap_mean_days_30d``, ``gap_std_days_30d``;
    ``unique_titles``, ``unique_genres``, ``unique_devices``; one
    ``genre_share_<g>`` per vocabulary genre and ``genre_share_other``; one
    ``device_share_<d>`` per vocabulary device and ``device_share_sum_top``;
    ``sessions_in_horizon`` and ``churn``. Measures that have no data stay
    NULL here; the dataset builders fill them.

    Input rows must be distinct sessions when counts are meant as sessions.
    """
    genre_names = share_column_names("genre_share_", genre_vocab, ["genre_share_other"])
    device_names = share_column_names("device_share_", device_vocab, ["device_share_sum_top"])
    agg = (windowed.groupBy(*keys)
           .agg(*behaviour_aggregates(windowed.columns, windows, genre_vocab, device_vocab,
                                      genre_col, device_col, title_col))
           .where(F.col("_n_feature") > 0))
    gap_mean, gap_std = _gap_stats(F.col("_active_dates"))
    dow_total = sum((F.col(f"_dow_{k}") for k in range(7)), F.lit(0))
    weekend = F.col("_dow_5") + F.col("_dow_6")
    genre_shares = {name: safe_share(f"_g_{i}", "_n_genred") for i, name in enumerate(genre_names)}
    device_shares = {name: safe_share(f"_d_{i}", "_n_deviced") for i, name in enumerate(device_names)}
    genre_top = sum((F.col(f"_g_{i}") for i in range(len(genre_vocab))), F.lit(0))
    device_top = sum((F.col(f"_d_{i}") for i in range(len(device_vocab))), F.lit(0))
    w = window_days
    cols = {
        "recency_days": whole_days_between("last_watch", "_cutoff"),
        f"dow_entropy_{w}d": entropy_from_counts(F.array(*[F.col(f"_dow_{k}") for k in range(7)])),
        f"weekend_share_{w}d": safe_share(weekend, dow_total),
        f"gap_mean_days_{w}d": gap_mean,
        f"gap_std_days_{w}d": gap_std,
        **genre_shares,
        "genre_share_other": F.when(
            F.col("_n_genred") > 0,
            F.greatest(F.lit(0.0), 1.0 - safe_share(genre_top, "_n_genred"))).otherwise(F.lit(1.0)),
        **device_shares,
        "device_share_sum_top": safe_share(device_top, "_n_deviced"),
        "churn": (F.col("sessions_in_horizon") == 0).cast("int"),
    }
    out = agg.withColumns(cols)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def category_counts(windowed: DataFrame, col: str, keys: Sequence[str] = USER_KEYS,
                    distinct_sessions: bool = False, name: str = "n") -> DataFrame:
    """Feature-window count per (key, category); NULL categories are dropped.

    Counts rows, or distinct ``session_id`` with ``distinct_sessions``.
    """
    rows = windowed.where(F.col("in_feature") & F.col(col).isNotNull())
    measure = F.count_distinct("session_id") if distinct_sessions else F.count(F.lit(1))
    return rows.groupBy(*keys, F.col(col).alias("category")).agg(measure.alias(name))


def category_entropy(counts: DataFrame, keys: Sequence[str] = USER_KEYS,
                     name: str = "entropy", n: str = "n") -> DataFrame:
    """Shannon entropy in nats of each key's category counts.

    The list per key has one entry per distinct category, so it is bounded
    by the vocabulary rather than by activity.
    """
    return counts.groupBy(*keys).agg(entropy_from_counts(F.collect_list(n)).alias(name))


def top_categories(counts: DataFrame, k: int, by: Sequence[str] = ("horizon_days",),
                   n: str = "n") -> DataFrame:
    """Global top-``k`` categories per ``by`` group: ``by..., category_rank,
    category, total``. Ties go to the smaller value in code point order."""
    totals = counts.groupBy(*by, "category").agg(F.sum(n).alias("total"))
    w = Window.partitionBy(*by).orderBy(F.col("total").desc(), F.col("category").asc())
    return (totals.withColumn("category_rank", F.row_number().over(w))
            .where(F.col("category_rank") <= k)
            .select(*by, "category_rank", "category", "total"))


def category_shares(population: DataFrame, counts: DataFrame, top: DataFrame,
                    keys: Sequence[str] = USER_KEYS, n: str = "n") -> DataFrame:
    """Long-form shares: one row per (key, top category) for every key of
    ``population``; share = the key's count in that category over its
    count across all non-null categories, 0 when either is 0.

    ``top`` carries at most ``k`` categories per horizon, so its broadcast
    is bounded.
    """
    by = [c for c in keys if c in top.columns]
    totals = counts.groupBy(*keys).agg(F.sum(n).alias("_total"))
    grid = population.select(*keys).join(F.broadcast(top.select(*by, "category")), on=by, how="inner")
    return (grid.join(counts, on=[*keys, "category"], how="left")
            .join(totals, on=list(keys), how="left")
            .select(*keys, "category", safe_share(F.col(n), F.col("_total")).alias("share")))


def favourite_category(windowed: DataFrame, col: str, keys: Sequence[str] = USER_KEYS,
                       name: str = "favourite", diversity: str = "diversity") -> DataFrame:
    """Most frequent non-null value by rows, ties to the smallest value, and
    the number of distinct non-null values, per key. Keys whose rows all
    lack the value get NULL and 0."""
    rows = windowed.where(F.col("in_feature"))
    counts = rows.groupBy(*keys, F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("_value").isNotNull()
    # The smallest (-count, value) is the most frequent value, ties to the smallest.
    return counts.groupBy(*keys).agg(
        F.min_by(F.when(known, F.col("_value")),
                 F.when(known, F.struct((-F.col("_n")).alias("n"), F.col("_value").alias("v")))).alias(name),
        F.count_if(known).alias(diversity),
    )
