"""Models and forecasts: laws that their results obey, and values that must survive CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewlapse.jobs import evaluation, forecasts
from viewlapse.sources import WATCH_HISTORY_SCHEMA, read_csv_table, write_csv


def test_backtest_keeps_up_with_recency(spark, sf_dir):
    rows = forecasts.churn_backtest(spark, sf_dir).orderBy("period").collect()
    assert [r.period for r in rows] == [1, 2, 3, 4, 5]
    assert [r.train_users for r in rows[:-1]] == [r.test_users for r in rows[1:]]
    known = [r for r in rows if r.model_auc is not None]
    assert known and sum(r.model_auc - r.recency_auc for r in known) / len(known) >= -0.05


def test_snapshots_add_up_periods_without_shuffling_a_copy_for_each(spark, tmp_path):
    """Made-up log: a busy user, one seen twice, one session sent twice and records that lack a key."""
    end = dt.datetime(2024, 6, 30, 18)
    seen = [("busy", f"b{i}", i // 5, 1.0) for i in range(300)] + [("rare", "r0", 20, None), ("rare", "r1", 35, float("nan")), ("rare", "r1", 36, 7.0)]
    seen += [(None, "n0", 20, 5.0), ("undated", "n1", None, 5.0)]
    rows = [(s, u, None, None if ago is None else end - dt.timedelta(days=ago), None, m, 50.0, None, None, None, None, None, i) for i, (u, s, ago, m) in enumerate(seen)]
    spark.createDataFrame(rows, WATCH_HISTORY_SCHEMA).write.parquet(str(tmp_path / "watch_history.parquet"))
    found = forecasts.labelled_snapshots(spark, str(tmp_path))
    assert {((end - r.cutoff).days, *r[1:]) for r in found.collect()} == {
        (14, "busy", 0, 35, 70, 150, 150.0, 0), (28, "busy", 0, 35, 70, 150, 150.0, 0), (14, "rare", 6, 1, 1, 2, 7.0, 1), (28, "rare", 8, 0, 1, 1, 7.0, 0)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "Exchange" not in plan.partition("Generate")[0]  # above it are the steps that follow the copies


def test_users_who_stay_away_are_more_at_risk(spark, data_root):
    users = forecasts.at_risk_users(spark, f"{data_root}/sf0.1")
    away, recent = users.agg(F.avg(F.when(F.col("recency_days") >= 15, F.col("churn_probability"))),
                             F.avg(F.when(F.col("recency_days") <= 6, F.col("churn_probability")))).first()
    assert away > recent
    assert dict(users.dtypes)["recency_days"] == "int" and users.where("recency_days not between 0 and 29").count() == 0
    assert users.where("churn_probability is null or churn_probability not between 0 and 1").count() == 0


def test_logistic_model_and_scores_cover_all_users(spark, sf_dir):
    report = {r["metric"]: r["value"] for r in evaluation.logistic_churn_model(spark, sf_dir).collect()}
    scored = evaluation.score_users(spark, sf_dir)
    assert scored.count() == report["train_users"] + report["test_users"]
    assert scored.where("predicted <> cast(probability_churn > 0.5 as int)").count() == 0


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Text made up to upset a CSV parser.
    texts = ['a,b', '"', '""x"', "\\", '\\"', "two\nlines", "cr\rhere", "both\r\n", " lead", "trail ", "\ttab\t", " NA", "na",
             "#c", "é \U0001f600", "'", ",", "\n", "a\\\\", "x" * 200_000]
    marks = ["", "NA", "#N/A N/A", "-1.#IND", "NULL", None]
    schema = "k int, t string, d double"
    df = spark.createDataFrame([(i, t, i / 7) for i, t in enumerate(texts + marks)], schema)
    write_csv(df.repartition(3), str(tmp_path / "csv"))
    back = read_csv_table(spark, str(tmp_path / "csv"), df.schema, multiline=True).orderBy("k").collect()
    assert [tuple(r) for r in back] == [(i, t if i < len(texts) else None, i / 7) for i, t in enumerate(texts + marks)]
