"""Approximate jobs stay within their promised error of the exact answer."""

import numpy as np


def test_misra_gries_small_k(spark):
    from cadence.operators.sketches import misra_gries

    # Made-up stream: one value a third of the time, one a tenth, the rest spread thin.
    vals = ["hot"] * 3000 + ["warm"] * 1000 + [f"v{i}" for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "name string").repartition(4)
    k = 99
    counters, n = misra_gries(df, "name", k)
    got = {r[0]: r[1] for r in counters.collect()}
    assert n == len(vals)
    assert got["hot"] >= 3000 - n / (k + 1) and got["hot"] <= 3000
    assert got["warm"] >= 1000 - n / (k + 1)
