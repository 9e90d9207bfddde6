"""Operators that describe the audience: value scores, retention, survival, shifts in behaviour, tastes and viewing countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlapse.operators.ranking import running_totals
from viewlapse.session import materialize


def rank_score(df: DataFrame, col: str, name: str, levels: int = 5, descending: bool = False) -> DataFrame:
    """Add ``name``: ``1 + floor(levels * w / n)``, with ``n`` rows where ``col`` is known and ``w`` of
    them below this row's value (above it with ``descending``). Equal values score equally; NULL gives NULL.

    Rows are counted per distinct value and the counts summed over value ranges, so no
    task sorts the whole table.
    """
    order = -F.col(col) if descending else F.col(col)
    counts = materialize(df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"), order.alias("_o"))
                         .agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n").alias("_all"))
    scores = running_totals(counts, ["_o"], ["_n"]).crossJoin(F.broadcast(total)).select(
        "_v", (F.floor(levels * (F.col("_n_cum") - F.col("_n")) / F.col("_all")) + 1).cast("int").alias(name))
    return df.join(scores, df[col] == scores["_v"], "left").drop("_v")


def monthly_retention(sessions: DataFrame) -> DataFrame:
    """``cohort_month, months_since, cohort_users, active_users, retention``: users grouped by the month
    of their first session, and how many of them watch in each month up to the last one of the log.

    One shuffle by user carries a set of months each, bounded by the length of the log.
    """
    months = F.array_sort(F.collect_set(F.trunc("watch_date", "month")))
    users = sessions.groupBy("user_id").agg(months.alias("_months"))
    active = materialize(
        users.select(F.col("_months")[0].alias("cohort_month"), F.explode("_months").alias("_month"))
        .groupBy("cohort_month", "_month").agg(F.count(F.lit(1)).alias("active_users")))
    last = active.agg(F.max("_month").alias("_last"))
    grid = (active.where(F.col("_month") == F.col("cohort_month"))
            .select("cohort_month", F.col("active_users").alias("cohort_users")).crossJoin(F.broadcast(last))
            .select("cohort_month", "cohort_users",
                    F.posexplode(F.expr("sequence(cohort_month, _last, interval 1 month)")).alias("months_since", "_month")))
    watching = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return grid.join(active, on=["cohort_month", "_month"], how="left").select(
        "cohort_month", "months_since", "cohort_users", watching.alias("active_users"),
        (watching / F.col("cohort_users")).alias("retention"))


def country_of_viewing(sessions: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``country``: the listed name where ``location_country`` is a known spelling, else that text itself."""
    listed = names.select(F.col("spelling").alias("location_country"), F.col("country").alias("_listed"))
    return (sessions.join(listed, on="location_country", how="left")
            .withColumn("country", F.coalesce("_listed", "location_country")).drop("_listed"))


def main_country(sessions: DataFrame) -> DataFrame:
    """``user_id, country``: where most of a user's sessions took place, ties to the first by name;
    NULL when no country is known."""
    per_country = sessions.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("country").isNotNull(), F.struct(-F.col("_n"), F.col("country"))))
    return per_country.groupBy("user_id").agg(best["country"].alias("country"))


def survival(lives: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group`` from ``tenure_days`` and ``ended`` (1 when the end was seen, 0 while it lasts).

    One row per tenure at which any ended: ``at_risk``, ``churned`` and ``survival``. Lives are counted
    per tenure first, so that a window holds at most one row for each day of the log.
    """
    counted = lives.groupBy(group, "tenure_days").agg(F.count(F.lit(1)).alias("_n"), F.sum("ended").cast("bigint").alias("churned"))
    longer = Window.partitionBy(group).orderBy(F.col("tenure_days").desc())
    ended = counted.withColumn("at_risk", F.sum("_n").over(longer)).where("churned > 0")
    lasting = F.product(1 - F.col("churned") / F.col("at_risk")).over(Window.partitionBy(group).orderBy("tenure_days"))
    return ended.select(group, "tenure_days", "at_risk", "churned", lasting.alias("survival"))


def distribution_shift(users: DataFrame, features: Sequence[str], periods: int) -> DataFrame:
    """Per feature and ``period`` (0 up to ``periods`` - 1): the largest gap between its distribution and that of the period before.

    The period before has the next higher number. Returns ``feature, period, users,
    training_users, drift``; users without a value are left out, and ``drift`` is NULL when a side has none.
    Users are counted per distinct value, and the counts summed over value ranges.
    """
    spark = users.sparkSession
    known = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    counts = users.select("period", known.alias("_f")).where("_f.value is not null").groupBy("period", "_f.feature", "_f.value").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    sides = (counts.select("feature", "period", "value", F.col("n").alias("users"), none.alias("training_users"))
             .unionByName(counts.select("feature", (F.col("period") - 1).alias("period"), "value", none.alias("users"), F.col("n").alias("training_users"))))
    key = ["feature", "period"]
    merged = materialize(sides.where(F.col("period").between(0, periods - 1)).groupBy(*key, "value").agg(
        F.sum("users").alias("users"), F.sum("training_users").alias("training_users")))
    totals = merged.groupBy(*key).agg(F.sum("users").alias("_users"), F.sum("training_users").alias("_training"))
    gap = F.abs(F.try_divide("users_cum", "_users") - F.try_divide("training_users_cum", "_training"))
    drift = (running_totals(merged, ["value"], ["users", "training_users"], key).join(totals, key)
             .groupBy(*key).agg(F.max(gap).alias("drift")))
    grid = spark.range(max(periods, 0)).select(F.explode(F.array(*map(F.lit, features))).alias("feature"), F.col("id").cast("int").alias("period"))
    return grid.join(totals, key, "left").join(drift, key, "left").select(
        *key, F.coalesce("_users", none).alias("users"), F.coalesce("_training", none).alias("training_users"), "drift")


def reach_by_group(viewers: DataFrame, groups: Sequence[str], items: str, name: str) -> DataFrame:
    """For every group of viewers and every element of their sets ``items``: how many of the group have it, and how that compares with all viewers.

    Returns the ``groups``, ``name``, ``group_viewers``, ``<name>_viewers``, ``reach`` and ``lift``, also where nobody
    in a group has the element. Only counts are joined: one row per group and element.
    """
    having = f"{name}_viewers"
    sizes = viewers.groupBy(*groups).agg(F.count(F.lit(1)).alias("group_viewers"))
    cells = materialize(viewers.select(*groups, F.explode(items).alias(name)).groupBy(*groups, name).agg(F.count(F.lit(1)).alias("_n")))
    overall = cells.groupBy(name).agg(F.sum("_n").alias("_everywhere")).crossJoin(sizes.agg(F.sum("group_viewers").alias("_all")))
    grid, found = sizes.crossJoin(overall).alias("g"), cells.alias("c")
    same = F.col(f"g.{name}") == F.col(f"c.{name}")
    for g in groups:
        same = same & F.col(f"g.{g}").eqNullSafe(F.col(f"c.{g}"))
    count = F.coalesce("c._n", F.lit(0)).cast("bigint")
    reach = count / F.col("group_viewers")
    return grid.join(found, same, "left").select(
        *[f"g.{g}" for g in groups], f"g.{name}", "group_viewers", count.alias(having), reach.alias("reach"),
        (reach / (F.col("_everywhere") / F.col("_all"))).alias("lift"))
