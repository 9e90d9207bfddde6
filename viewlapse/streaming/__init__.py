"""Incremental maintenance of the session, catalog and profile tables, and
streaming deduplication of the viewing log."""
from viewlapse.streaming.streams import session_dedup_stream, user_activity_stream

__all__ = [
    "user_activity_stream",
]
