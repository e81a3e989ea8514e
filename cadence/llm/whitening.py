"""Whitening of embeddings: projections on the main directions of their spread, each with variance 1.

The centred vectors are the rows of a distributed block matrix. Its transpose
times itself is their scatter, a small matrix whose eigenvectors are taken on
the driver; a second block multiplication projects every row. What reaches the
driver grows with the number of dimensions, and by one pair of numbers per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import checkpointed

COMPONENTS = 8
#: Rows of a block, and the most columns of one.
BLOCK_ROWS, BLOCK_COLUMNS = 4096, 1024
#: Variance below this share of the greatest counts as none.
FLAT = 1e-12
#: Vectors are put on a grid of this many steps a unit, so that their sums are exact in any order, and moved by an offset.
STEPS, OFFSET = 1024, 100_000


@dataclass(frozen=True)
class Whitened:
    """``rows`` has (row, projected); a projection is null where its component has no variance."""

    rows: DataFrame
    explained: list[float]
    identity_error: float


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` stored with ``row``, a number from 0 without gaps."""
    made = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    # The upper bits of these numbers name a partition, the lower ones a row in it.
    part = F.shiftright("row", 33)
    sizes = made.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    dense = F.col("start") + F.col("row") - F.shiftleft(part, 33)
    return made.join(starts, part == F.col("part")).withColumn("row", dense).drop("part", "start")


def _times(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """left x right, the middle dimension cut into ``splits`` parts that are multiplied apart and added up."""
    wrapper = left._java_matrix_wrapper
    return BlockMatrix(wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits), left.rowsPerBlock, right.colsPerBlock)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The sum over all rows of each row's products with itself."""
    parts = matrix._java_matrix_wrapper._java_model.blocks().getNumPartitions()
    return _times(matrix.transpose(), matrix, parts).toLocalMatrix().toArray()


def _local(spark: SparkSession, values: np.ndarray, rows_per_block: int) -> BlockMatrix:
    """A small matrix in blocks."""
    rows, columns = values.shape
    blocks = [((i // rows_per_block, 0), DenseMatrix(len(v := values[i : i + rows_per_block]), columns, v.ravel(order="F"))) for i in range(0, rows, rows_per_block)]
    return BlockMatrix(spark.sparkContext.parallelize(blocks, 1), rows_per_block, columns, rows, columns)


def whiten(rows: DataFrame, mean: list[float], components: int = COMPONENTS) -> Whitened:
    """Projects (row, vector) on the ``components`` directions of greatest variance.

    ``row`` numbers the rows from 0, ``vector`` holds finite doubles, as many
    as ``mean``. Eigenvectors have length 1, and their greatest entry is
    positive; fewer dimensions give fewer components.
    """
    spark, n, dims = rows.sparkSession, rows.count(), len(mean)
    centred = F.transform("vector", lambda v, i: v.cast("double") - F.get(F.lit(mean), i))
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(vectors, n, dims).toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)
    values, directions = np.linalg.eigh(_scatter(matrix) / n)
    values, directions = np.maximum(values[::-1], 0), directions[:, ::-1]
    total, spread = values.sum(), values[:components]
    some = spread > FLAT * values[0]
    chosen = directions[:, :components] * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(dims)])[:components]
    weights = np.divide(chosen, np.sqrt(spread), out=np.zeros_like(chosen), where=some)
    projected = _times(matrix, _local(spark, weights, BLOCK_COLUMNS))
    identity = _scatter(projected) / n - np.diag(some.astype(float))
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    kept = F.transform(vector_to_array("vector"), lambda v, i: F.when(F.get(F.lit(some.tolist()), i), v))
    return Whitened(
        found.select(F.col("index").alias("row"), kept.alias("projected")),
        (spread / total if total else spread).tolist(),
        float(np.abs(identity).max()),
    )


def usable(vector: Column) -> Column:
    """Whether a vector holds numbers only."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``vectors`` has vec_id and ``embedding``, which is first put on a grid of
    whole numbers. ``n`` is the number of vectors, ``deviation`` the exact
    squared distance of n times the vector from the sum of all (null if a long
    can't hold it), and ``explained`` the component's share of the variance.
    Vectors that are null or empty, or hold an entry that is null or not
    finite, are left out, and so are those of another length than most.
    ``whitened`` is null for components without variance, as with a single
    vector. Repeated rows count and come out as often as they are given; other
    columns are ignored.
    """
    # Entries beyond 2^40 either way are held at it, so that the grid's numbers fit a long.
    far = F.lit(float(2**40))
    grid = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double"), far), -far) * STEPS) + OFFSET)
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", grid.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if usual is None:
        names = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], names)
    dims, n = usual
    rows = numbered(rows.where(F.size("vector") == dims))
    sums = rows.select(F.posexplode("vector").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"))
    total = [r.s for r in sums.orderBy("i").collect()]
    found = whiten(rows, [s / n for s in total], components)

    apart = F.zip_with("vector", F.lit(total), lambda v, s: F.try_subtract(F.try_multiply(v, F.lit(n).cast("long")), s.cast("long")))
    squares = F.aggregate(apart, F.lit(0).cast("long"), lambda t, d: F.try_add(t, F.try_multiply(d, d)))
    each = rows.select("row", "vec_id", squares.alias("deviation")).join(found.rows, "row")
    return each.select("vec_id", "deviation", F.posexplode("projected").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(found.explained), F.col("place")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their eight main components."""
    return whitened_components(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
