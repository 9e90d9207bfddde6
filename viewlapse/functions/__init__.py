"""Column expressions shared by the operators."""

from viewlapse.functions.columns import (
    clip,
    days,
    entropy_from_counts,
    flag_to_int,
    in_window,
    nan_to_null,
    safe_share,
    whole_days_between,
)

__all__ = [
    "clip", "days", "entropy_from_counts", "flag_to_int", "in_window",
    "nan_to_null", "safe_share", "whole_days_between",
]
