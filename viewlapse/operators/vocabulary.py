"""Which genres and devices have a share column of their own, and what it is called.

A vocabulary is fitted once, over all horizons, and binds every category to one
column name. Saved beside a model, it gives later feature tables the same columns with the same
meaning, whatever is popular by then.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse import settings
from viewlapse.operators.features import share_column_names, top_categories

# Per kind of category: what its share columns begin with, and the fixed column that begins alike.
PREFIXES = {"genre_primary": ("genre_share_", "genre_share_other"), "device_type": ("device_share_", "device_share_sum_top")}


@dataclass(frozen=True)
class ShareVocabulary:
    """``top``: for each kind of category and horizon the most frequent values, most frequent first."""

    top: Mapping[str, Mapping[int, tuple[str, ...]]]

    @property
    def kinds(self) -> list[str]:
        return list(self.top)

    def columns(self, kind: str) -> dict[str, str]:
        """The share column of every value of any horizon, in order of the values."""
        prefix, fixed = PREFIXES[kind]
        values = sorted({value for top in self.top[kind].values() for value in top})
        return dict(zip(values, share_column_names(prefix, values, [fixed])))

    def at(self, horizons: Sequence[int]) -> ShareVocabulary:
        """The lists of the only horizon it was fitted at, for use at others."""
        return ShareVocabulary({kind: {int(h): top for h in horizons for top in own.values()} for kind, own in self.top.items()})

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per kind, horizon and value: ``kind, horizon_days, category_rank, category, column_name``."""
        names = {kind: self.columns(kind) for kind in self.kinds}
        rows = [(kind, horizon, rank, value, names[kind][value]) for kind, horizons in self.top.items()
                for horizon, top in horizons.items() for rank, value in enumerate(top, 1)]
        return spark.createDataFrame(rows, "kind string, horizon_days int, category_rank int, category string, column_name string")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as a small Parquet table; fails when the path exists."""
        self.table(spark).coalesce(1).write.parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> ShareVocabulary:
    """Read back what :meth:`ShareVocabulary.save` wrote."""
    return _from_rows(spark.read.parquet(path))


def _from_rows(rows: DataFrame) -> ShareVocabulary:
    top: dict[str, dict[int, list[str]]] = {kind: {} for kind in PREFIXES}
    for row in rows.orderBy("horizon_days", "category_rank").collect():
        top[row["kind"]].setdefault(row["horizon_days"], []).append(row["category"])
    return ShareVocabulary({kind: {h: tuple(values) for h, values in horizons.items()} for kind, horizons in top.items()})


def fit_vocabulary(rows: DataFrame, sizes: Mapping[str, int] | None = None, by: Sequence[str] = ("horizon_days",)) -> ShareVocabulary:
    """The categories with most sessions at every horizon, ties to the smaller value.

    ``rows`` has ``horizon_days``, ``sessions`` and the category columns, one row or more per category. ``sizes``
    says how many values of each kind to take; that many rows a horizon reach the Spark driver.
    """
    sizes = sizes or {"genre_primary": settings.TOP_GENRES, "device_type": settings.TOP_DEVICES}
    named = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("category")) for kind in sizes])).alias("named")
    counts = rows.select(*by, "sessions", named).select(*by, "sessions", "named.*").where("category is not null")
    top = top_categories(counts, max(sizes.values()), (*by, "kind"), "sessions")
    wanted = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("kind"))
    return _from_rows(top.where(F.col("category_rank") <= wanted))
