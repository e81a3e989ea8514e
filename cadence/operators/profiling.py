"""Table profiles: shape, missing values, frequencies and histograms.

Each profile is one aggregate over the table, so it is a single pass with
partial aggregation in every task and a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.schemas import KEY_LABELS


def table_profile(df: DataFrame) -> DataFrame:
    """(column, dtype, n_rows, n_non_null) for every column, in one pass."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__n_rows"), *[F.count(F.col(c)).alias(c) for c in cols]
    )
    long = counts.unpivot(["__n_rows"], cols, "column", "n_non_null")
    types = F.create_map(
        *[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))]
    )
    return long.select(
        "column",
        types[F.col("column")].alias("dtype"),
        F.col("__n_rows").alias("n_rows"),
        F.col("n_non_null").cast("bigint").alias("n_non_null"),
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """(missing_columns, n): the null columns of each row joined by ',', counted."""
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    return df.groupBy(pattern.alias("missing_columns")).agg(F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, n) for each non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(col))
    )


def column_range(df: DataFrame, col: str, prefix: str) -> DataFrame:
    return df.agg(F.min(col).alias(f"min_{prefix}"), F.max(col).alias(f"max_{prefix}"))


def threshold_classes(df: DataFrame, col: str, cutoff: float) -> DataFrame:
    """(is_popular, n): rows at or above ``cutoff`` and below it; nulls dropped."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy((F.col(col) >= F.lit(cutoff)).alias("is_popular"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over the observed range, empty bins included.

    The range is one aggregate whose two numbers come back to the driver and
    enter the plan as literals; each value's bin is then a native expression
    and the only shuffle is the per-bin count. The maximum falls in the last
    bin, and a constant column puts every value in bin 0.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    lo0, hi0 = values.agg(F.min("x"), F.max("x")).first()
    if lo0 is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, width = F.lit(float(lo0)), F.lit(float(hi0) - float(lo0))
    b = F.lit(0) if hi0 == lo0 else F.least(F.floor((F.col("x") - lo) * F.lit(bins) / width), F.lit(bins - 1))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width / F.lit(bins)).alias("lo"),
        (lo + (F.col("bin") + 1) * width / F.lit(bins)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def histograms(df: DataFrame, cols: list[str], bins: int = 50) -> DataFrame:
    """(feature, bin, lo, hi, n): the histogram of each column over its own range.

    All ranges come from one aggregate and all counts from another, so the
    table is read twice, however many columns there are. A column without
    values has no rows.
    """
    spark = df.sparkSession
    numbers = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    ends = numbers.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in cols for f in (F.min, F.max)]).first()
    ranges = {c: (ends[f"min_{c}"], ends[f"max_{c}"]) for c in cols if ends[f"min_{c}"] is not None}
    if not ranges:
        return spark.createDataFrame([], "feature string, bin int, lo double, hi double, n bigint")

    def placed(c: str):
        lo, hi = ranges[c]
        b = F.least(F.floor((F.col(c) - lo) * bins / F.lit(hi - lo)), F.lit(bins - 1)) if hi > lo else F.lit(0)
        return F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), b).cast("int").alias("bin"))

    counts = numbers.select(F.inline(F.array(*[placed(c) for c in ranges]))).where("bin is not null").groupBy("feature", "bin").count()
    known = spark.createDataFrame([(c, *r) for c, r in ranges.items()], "feature string, lo0 double, hi0 double")
    grid = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = F.col("hi0") - F.col("lo0")
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        "bin",
        (F.col("lo0") + F.col("bin") * width / bins).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * width / bins).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("n"),
    )


def key_distribution(df: DataFrame) -> DataFrame:
    """(key, label, n): rows per musical key with its pitch-class name."""
    labels = F.array(*[F.lit(x) for x in KEY_LABELS])
    return (
        df.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("key", F.get(labels, F.col("key")).alias("label"), "n")
    )
