"""Models over audio features, fitted with Spark ML and refined where exactness matters.

Spark ML fits with distributed passes (tree aggregation of sufficient
statistics), so the data never leaves the executors; only coefficients and
centres, a few numbers each, come back to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpointed


def assemble(df: DataFrame, cols, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(
        df.select("*", *[F.col(c).cast("double").alias(f"_d_{c}") for c in cols])
        .drop(*cols)
        .select("*", *[F.col(f"_d_{c}").alias(c) for c in cols])
        .drop(*[f"_d_{c}" for c in cols])
    )


def _sq_dist(cols, center) -> F.Column:
    return reduce(lambda a, b: a + b, [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center)])


def nearest_center(cols, centers) -> F.Column:
    """Index of the nearest centre, as a native expression over literal centres."""
    d = F.array(*[_sq_dist(cols, c) for c in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans_fixed_point(
    points: DataFrame, cols, k: int = 8, seed: int = 7, max_rounds: int = 200, settle: float = 1e-12
) -> DataFrame:
    """(id, cluster): k-means whose result is a fixed point of Lloyd's step.

    Spark ML's k-means (k-means|| start) does the bulk of the work; Lloyd
    rounds then continue over native expressions until the centres stop
    moving (by ``settle``), so every point's nearest centre is the mean of
    its own cluster. A cluster left empty is re-seeded with the point
    farthest from its old centre. Clusters that haven't settled after
    ``max_rounds`` are an error.
    """
    points = checkpointed(points.select("id", *cols))
    n = points.count()
    if n <= k:
        # one cluster per point is the only split with no empty cluster
        from pyspark.sql import Window

        return points.select("id", (F.row_number().over(Window.orderBy("id")) - 1).cast("int").alias("cluster"))
    vec = assemble(points, cols)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(centers[-1])
    for _ in range(max_rounds):
        assigned = points.withColumn("cluster", nearest_center(cols, centers))
        stats = {
            r["cluster"]: r
            for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        }
        new = []
        for i in range(k):
            if i in stats:
                new.append([float(stats[i][c]) for c in cols])
            else:
                far = assigned.withColumn("_d", _sq_dist(cols, centers[i])).orderBy(F.desc("_d"), "id").first()
                new.append([float(far[c]) for c in cols])
        moved = max(abs(a - b) for ca, cb in zip(new, centers) for a, b in zip(ca, cb))
        centers = new
        if moved <= settle and len(stats) == k:
            return points.withColumn("cluster", nearest_center(cols, centers)).select("id", "cluster")
    raise RuntimeError(f"clusters still change after {max_rounds} rounds")


def least_squares_fit(rows: DataFrame, label: str, cols) -> DataFrame:
    """(id, fitted): ordinary least squares with an intercept, no regularisation."""
    vec = checkpointed(assemble(rows.select("id", F.col(label).cast("double").alias("label"), *cols), cols))
    if vec.limit(1).count() == 0:
        return rows.sparkSession.createDataFrame([], "id string, fitted double")
    # "auto" solves the normal equations and falls back to L-BFGS when they are singular
    model = LinearRegression(
        featuresCol="features", labelCol="label", solver="auto", regParam=0.0, standardization=False
    ).fit(vec)
    return model.transform(vec).select("id", F.col("prediction").alias("fitted"))


def logistic_fit(rows: DataFrame, label_col: str, cols, newton_rounds: int = 50) -> DataFrame:
    """(id, probability): maximum-likelihood logistic regression with an intercept.

    L-BFGS in Spark ML gives a close start; Newton steps then finish the job.
    Each step is one aggregation of the gradient and Hessian (12 and 78
    numbers) over the rows, solved on the driver, so the score equations hold
    to rounding: the probabilities sum to the number of positive labels. It is
    an error if they don't after ``newton_rounds``.
    """
    import numpy as np

    vec = checkpointed(assemble(rows.select("id", F.col(label_col).cast("double").alias("label"), *cols), cols))
    n_rows, n_pos = vec.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n_rows:
        return rows.sparkSession.createDataFrame([], "id string, probability double")
    if n_pos in (0, n_rows):
        # one class only: the likelihood grows without bound toward that class
        return vec.select("id", F.lit(float(n_pos > 0)).alias("probability"))
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, maxIter=200, tol=1e-10
    ).fit(vec)
    beta = np.array([model.intercept] + list(model.coefficients))
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    n = len(xs)
    for _ in range(newton_rounds):
        eta = reduce(lambda a, b: a + b, [x * F.lit(float(b)) for x, b in zip(xs, beta)])
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        wgt = p * (F.lit(1.0) - p)
        aggs = [F.sum(xs[i] * (F.col("label") - p)).alias(f"g{i}") for i in range(n)]
        aggs += [F.sum(xs[i] * xs[j] * wgt).alias(f"h{i}_{j}") for i in range(n) for j in range(i, n)]
        r = vec.agg(*aggs).first()
        g = np.array([r[f"g{i}"] for i in range(n)])
        h = np.zeros((n, n))
        for i in range(n):
            for j in range(i, n):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"]
        # Labels that a plane parts have no finite best fit; their score equations hold in the limit.
        if np.max(np.abs(g)) < 1e-11 * n_rows:
            break
        beta = beta + np.linalg.lstsq(h, g, rcond=None)[0]
    else:
        raise RuntimeError(f"the fit hasn't settled after {newton_rounds} rounds")
    eta = reduce(lambda a, b: a + b, [x * F.lit(float(b)) for x, b in zip(xs, beta)])
    return vec.select("id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).alias("probability"))


def multiclass_fit(train: DataFrame, score: DataFrame, cols) -> DataFrame:
    """(id, label, probability) for ``score`` rows from a multinomial logistic model.

    ``train`` has (id, label string, *cols); labels are indexed by frequency.
    """
    from pyspark.ml.feature import StringIndexer

    train = checkpointed(train)
    labels_seen = [r[0] for r in train.select("label").distinct().limit(2).collect()]
    if len(labels_seen) < 2:
        only = labels_seen[0] if labels_seen else None
        out = score.select("id", F.lit(only).cast("string").alias("label"), F.lit(1.0).alias("probability"))
        return out if only is not None else out.where(F.lit(False))
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc").fit(train)
    model = LogisticRegression(
        featuresCol="features", labelCol="label_idx", family="multinomial", regParam=0.01, maxIter=100
    ).fit(assemble(indexer.transform(train), cols))
    scored = model.transform(assemble(score, cols))
    labels = F.array(*[F.lit(x) for x in indexer.labels])
    return scored.select(
        "id",
        F.get(labels, F.col("prediction").cast("int")).alias("label"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
