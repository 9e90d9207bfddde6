"""Table schemas, readers and writers."""

from viewlapse.sources.tables import (
    MOVIES_SCHEMA,
    SUBSCRIBERS_SCHEMA,
    WATCH_HISTORY_SCHEMA,
    conform_schema,
    read_country_names,
    read_csv_table,
    read_movies,
    read_subscribers,
    read_table,
    read_watch_history,
    write_csv,
    write_table,
)

__all__ = [
    "MOVIES_SCHEMA", "SUBSCRIBERS_SCHEMA", "WATCH_HISTORY_SCHEMA", "conform_schema",
    "read_country_names", "read_csv_table", "read_movies", "read_subscribers", "read_table",
    "read_watch_history", "write_csv", "write_table",
]
