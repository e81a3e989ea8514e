"""Small-memory summaries: frequent items by mergeable Misra-Gries counters.

Each task keeps at most ``k`` counters over the values it reads (Misra and
Gries, 1982), folding in one Arrow batch at a time with vectorised pandas
counts, so a task's memory is bounded by ``k`` and the batch size, not by
the data. Per-task summaries are merged by summing counters (Agarwal et al.,
"Mergeable Summaries", PODS 2012): every counter then underestimates its
value's true count by at most N / (k + 1) over the whole input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries(df: DataFrame, col: str, k: int) -> tuple[DataFrame, int]:
    """((value, est_count), N): counters with est_count in [true - N/(k+1), true].

    N is the number of non-null values read, counted in the same pass. Values
    missing from the result have a true count of at most N/(k+1). The
    per-task summaries (at most k rows each) are materialised once, so the
    total and the counters come from one pass over the input.
    """
    from cadence.session import checkpointed

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for b in batches:
            counts = b[col].value_counts()
            seen += int(counts.sum())
            counters = counters.add(counts, fill_value=0).astype("int64")
            counters = _prune(counters, k)
        values = list(counters.index.astype(object)) + [None]
        yield pd.DataFrame({"value": values, "c": list(counters.to_numpy(dtype="int64")) + [seen]})

    partial = df.select(col).where(F.col(col).isNotNull()).mapInPandas(summarize, "value string, c bigint")
    partial = checkpointed(partial)
    n = partial.where(F.col("value").isNull()).agg(F.sum("c")).first()[0] or 0
    counters = partial.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.sum("c").cast("bigint").alias("est_count")
    )
    return counters, int(n)
