"""Declared schemas of the three raw inputs and their readers and writers.

Inputs are read by column name and cast to the declared type, so a file whose
columns arrive in another order, or as text, still lands in the same schema.
A missing required column fails the read; a missing optional column is added
as NULL so that the features built on it degrade to "no data".
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WATCH_HISTORY_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("watch_date", T.TimestampNTZType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("watch_duration_minutes", T.DoubleType()),
    T.StructField("progress_percentage", T.DoubleType()),
    T.StructField("action", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("location_country", T.StringType()),
    T.StructField("is_download", T.BooleanType()),
    T.StructField("user_rating", T.DoubleType()),
    T.StructField("ingest_seq", T.LongType()),
])
WATCH_HISTORY_REQUIRED = ("session_id", "user_id", "watch_date")

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("genre_primary", T.StringType()),
    T.StructField("genre_secondary", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("duration_minutes", T.DoubleType()),
    T.StructField("rating", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("country_of_origin", T.StringType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("production_budget", T.DoubleType()),
    T.StructField("box_office_revenue", T.DoubleType()),
    T.StructField("number_of_seasons", T.IntegerType()),
    T.StructField("number_of_episodes", T.IntegerType()),
    T.StructField("is_original", T.StringType()),
    T.StructField("added_to_platform", T.DateType()),
    T.StructField("content_warning", T.BooleanType()),
    T.StructField("ingest_seq", T.LongType()),
])
MOVIES_REQUIRED = ("movie_id",)

SUBSCRIBERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state_province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("subscription_plan", T.StringType()),
    T.StructField("subscription_start_date", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("monthly_spend", T.DoubleType()),
    T.StructField("primary_device", T.StringType()),
    T.StructField("household_size", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
])
SUBSCRIBERS_REQUIRED = ("user_id",)

# Text that means "missing" in CSV input, besides the empty cell.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

COUNTRY_NAMES_SCHEMA = T.StructType([
    T.StructField("spelling", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
])
COUNTRY_NAMES_REQUIRED = ("spelling", "country")


def conform_schema(df: DataFrame, schema: T.StructType,
                   required: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Raises ``ValueError`` when a required column is absent; adds any other
    absent column as NULL. Text that does not parse becomes NULL.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               required: tuple[str, ...] = ()) -> DataFrame:
    """Read one Parquet table and conform it to ``schema``."""
    return conform_schema(spark.read.parquet(path), schema, required)


def _table_path(location: str, name: str) -> str:
    if location.endswith(".parquet") or location.endswith(".csv"):
        return location
    return os.path.join(location, f"{name}.parquet")


def read_watch_history(spark: SparkSession, location: str) -> DataFrame:
    """The viewing-session log; ``location`` is the file or its folder."""
    return read_table(spark, _table_path(location, "watch_history"),
                      WATCH_HISTORY_SCHEMA, WATCH_HISTORY_REQUIRED)


def read_movies(spark: SparkSession, location: str) -> DataFrame:
    """The content catalog, one row per received catalog version."""
    return read_table(spark, _table_path(location, "movies"), MOVIES_SCHEMA, MOVIES_REQUIRED)


def read_subscribers(spark: SparkSession, location: str) -> DataFrame:
    """Subscriber profile records."""
    return read_table(spark, _table_path(location, "subscribers"),
                      SUBSCRIBERS_SCHEMA, SUBSCRIBERS_REQUIRED)


def read_country_names(spark: SparkSession, location: str) -> DataFrame:
    """Known spellings of country names, each with the one name to use."""
    return read_table(spark, _table_path(location, "country_names"), COUNTRY_NAMES_SCHEMA, COUNTRY_NAMES_REQUIRED)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   required: tuple[str, ...] = (), null_tokens=NULL_TOKENS,
                   multiline: bool = False) -> DataFrame:
    """Read a headed CSV as text, null the missing-value tokens, then cast by name.

    Reading as text first keeps a bad cell from failing the read and lets the
    columns arrive in any order. A token counts only as the exact text of a cell.
    ``multiline`` handles quoted line breaks but stops Spark from splitting a file across
    tasks; :func:`write_csv` therefore writes files of bounded length.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("lineSep", "\n")
           .option("multiLine", multiline).option("mode", "PERMISSIVE").csv(path))
    tokens = list(null_tokens)
    cleaned = raw.select(*[
        F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c.strip())
        for c in raw.columns
    ])
    return conform_schema(cleaned, schema, required)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Overwrite ``path`` with headed CSV files that keep every value as it is.

    All cells are quoted, so spaces, quotes, commas and line breaks survive;
    numbers and times are written in full precision.
    """
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    (text.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", True)
     .option("lineSep", "\n").option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite ``path`` with a Parquet table, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
