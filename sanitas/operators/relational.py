"""Grouping and averaging as the warehouse defines them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_ignoring_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row per group of ``cols`` compared by ``lower()``; each output column
    holds one stored spelling of its group (the smallest).  ``lower()`` keeps
    the aggregate a hash aggregate with a map-side partial step."""
    cols = list(cols)
    keys = [F.lower(F.col(c)).alias(f"_lc_{c}") for c in cols]
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in cols])


def mean_ratio(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL when nothing was counted.  The
    exact decimal total is converted once, so engines agree to the last bit."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
