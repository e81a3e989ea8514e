"""Euclidean distance over audio features as a native expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.schemas import FEATURES


def euclidean(left: list[Column], right: list[Column]) -> Column:
    """sqrt(sum((a - b)^2)); null when any value is null."""
    terms = [(a - b) * (a - b) for a, b in zip(left, right)]
    return F.sqrt(reduce(lambda x, y: x + y, terms))


def pair_distance(features=FEATURES, suffix: str = "2", prefix: str = "") -> Column:
    """Distance between columns ``f`` and ``f + suffix`` of one row."""
    return euclidean(
        [F.col(prefix + f) for f in features], [F.col(prefix + f + suffix) for f in features]
    )


def all_present(cols) -> Column:
    """True when every named column is non-null."""
    return reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in cols])
