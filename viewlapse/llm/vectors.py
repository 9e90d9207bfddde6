"""Embedding columns as whole numbers and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def quantised(vector: str, steps: int) -> Column:
    """The vector in whole steps of 1/``steps``, rounded down; null unless every entry is a finite number."""
    whole = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix, one row for each list. Raises ValueError when lengths differ."""
    lengths = np.unique(column.value_lengths().to_numpy())
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {lengths.tolist()}")
    return column.flatten().to_numpy().reshape(len(column), -1)
