"""Exact nearest neighbours within groups, by a tree of cells that is kept in tables.

The points of each group are cut into cells at the means of their widest
dimensions, and large cells again, until every cell holds a few points. A cell
knows its bounds in all dimensions. A query goes down the tree twice. First it
follows the closest cells only, and the points that it meets there bound how
far its neighbours can be. Then it takes every cell within that reach, and the
nearest of their points are the answer.

Every step is an equi-join on the cell, so neither a common group nor an
outlying query pairs everything with everything. Points that coincide are the
same distance from everywhere, so only the first few of them by id can be
among anybody's neighbours, and the others are no candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpointed, stored

#: Points in a cell, at most.
CELL_POINTS = 128
#: Points that a query meets to bound the distance of its neighbours, at least.
FIRST_POINTS = 400
#: Distances are bounded with this much room for rounding.
SLACK = 1e-9


def _root_of_squares(terms: list[str]) -> Column:
    return F.expr(f"sqrt({' + '.join(f'({t}) * ({t})' for t in terms)})")


def distance(a: str, b: str, dims: int) -> Column:
    """Euclidean distance of two array columns."""
    return _root_of_squares([f"{a}[{i}] - {b}[{i}]" for i in range(dims)])


def _nearest_corner(dims: int) -> Column:
    """How far ``at`` is from a cell's bounds, 0 inside them."""
    return _root_of_squares([f"greatest(low[{i}] - at[{i}], at[{i}] - high[{i}], 0D)" for i in range(dims)])


def _cuts() -> Column:
    """The means of the dimensions at which a cell is cut, null for the others.

    A cut about halves a cell, so as many of the widest dimensions are taken
    as bring it to about ``CELL_POINTS``.
    """
    wanted = F.ceil(F.log2(F.col("points") / CELL_POINTS))
    wide = F.zip_with("high", "low", lambda h, l: h - l)
    place = lambda i: F.size(F.filter(wide, lambda w, j: (w > F.get(wide, i)) | ((w == F.get(wide, i)) & (j < i))))
    return F.transform("means", lambda m, i: F.when(place(i) < wanted, m))


def build_tree(points: DataFrame, dims: int) -> tuple[list[DataFrame], DataFrame]:
    """(levels, leaves) of the points (group, id, at), ``at`` being an array of ``dims`` doubles.

    A level has (parent, cell, points, low, high); a cell that isn't cut any
    more is its own parent on the levels below. Leaves are the points with
    their last cell.
    """
    def per_dimension(function: str) -> Column:
        return F.expr(f"array({', '.join(f'{function}(at[{i}])' for i in range(dims))})")

    # A mean can round to the greatest value; the points that have it part from the others even so.
    side = F.expr(" + ".join(f"if(at[{i}] > cuts[{i}] or (cuts[{i}] is not null and at[{i}] = high[{i}]), {2**i}, 0)" for i in range(dims)))
    rest = checkpointed(points.select(F.xxhash64("group").alias("parent"), F.xxhash64("group").alias("cell"), "group", "id", "at"))
    levels: list[DataFrame] = []
    leaves: list[DataFrame] = []
    while True:
        cells = rest.groupBy("parent", "cell").agg(
            F.count(F.lit(1)).alias("points"), per_dimension("min").alias("low"), per_dimension("max").alias("high"), per_dimension("avg").alias("means")
        )
        # Coinciding points can't be parted.
        cells = cells.withColumn("cuts", F.when((F.col("points") > CELL_POINTS) & (F.col("low") != F.col("high")), _cuts())).drop("means")
        small = F.col("cuts").isNull()
        if levels:
            cells = cells.unionByName(levels[-1].where(small).withColumn("parent", F.col("cell")))
        levels.append(stored(cells, "neighbour_cells"))
        cut = levels[-1].where(~small).select("cell", "cuts", "high")
        leaves.append(rest.join(levels[-1].where(small).select("cell"), "cell", "left_semi").select("cell", "group", "id", "at"))
        if cut.isEmpty():
            return levels, reduce(DataFrame.unionByName, leaves)
        parted = rest.drop("parent").join(cut, "cell")
        rest = checkpointed(parted.select(F.col("cell").alias("parent"), F.xxhash64("cell", side).alias("cell"), "group", "id", "at"))


def _down(queries: DataFrame, levels: list[DataFrame], dims: int, keep) -> DataFrame:
    """``queries`` with each ``cell`` of the last level that ``keep`` lets through on all levels."""
    found = queries.withColumn("cell", F.xxhash64("group"))
    for level in levels[1:] or levels:
        below = found.withColumnRenamed("cell", "parent").join(level, "parent").withColumn("near", _nearest_corner(dims))
        found = keep(below).select(*queries.columns, "cell")
    return found


def _closest(cells: DataFrame) -> DataFrame:
    """Each query's closest cells, as many as hold ``FIRST_POINTS``."""
    closer = Window.partitionBy("query").orderBy("near", "cell").rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn("held", F.coalesce(F.sum("points").over(closer), F.lit(0))).where(F.col("held") < FIRST_POINTS)


def _meet(cells: DataFrame, leaves: DataFrame, k: int, dims: int, decimals: int | None) -> DataFrame:
    """(query, place, distance, id): the ``k`` nearest points in the cells of each query, within its ``reach``."""
    there = leaves.select("cell", F.col("group").alias("of"), "id", F.col("at").alias("there"))
    met = cells.join(there, "cell").where("group = of").withColumn("far", distance("at", "there", dims)).where(F.col("far") <= F.col("reach") + SLACK)
    shown = met.select("query", (F.round("far", decimals) if decimals is not None else F.col("far")).alias("distance"), "id")
    best = Window.partitionBy("query").orderBy("distance", "id")
    return shown.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def _first_reach(cells: DataFrame, leaves: DataFrame, k: int, dims: int) -> DataFrame:
    """(query, reach): a distance within which each query has ``k`` points in its ``cells``, or all of them if they are fewer.

    A query meets hundreds of points here. They are dealt into ``3 * k`` parts
    by id, and the ``k``-th least of the parts' least distances is the reach.
    That takes one row of sums per query, where ranking would sort all points.
    """
    there = leaves.select("cell", F.col("group").alias("of"), F.col("at").alias("there"), F.pmod(F.xxhash64("id"), F.lit(3 * k)).alias("part"))
    met = cells.join(there, "cell").where("group = of").select("query", "part", distance("at", "there", dims).alias("far"))
    least = met.groupBy("query").agg(F.max("far").alias("most"), *(F.min(F.when(F.col("part") == i, F.col("far"))).alias(f"part{i}") for i in range(3 * k)))
    filled = F.sort_array(F.array_compact(F.array(*(f"part{i}" for i in range(3 * k)))))
    return least.select("query", F.coalesce(F.get(filled, k - 1), "most").alias("reach"))


def near_cells(queries: DataFrame, levels: list[DataFrame], leaves: DataFrame, k: int, dims: int) -> DataFrame:
    """``queries`` with each ``cell`` that can hold one of their ``k`` nearest points."""
    reach = checkpointed(_first_reach(_down(queries, levels, dims, _closest), leaves, max(k, 1), dims))
    return _down(queries.join(reach, "query"), levels, dims, lambda cells: cells.where(F.col("near") <= F.col("reach") + SLACK))


def nearest(queries: DataFrame, points: DataFrame, k: int, dims: int, decimals: int | None = None) -> DataFrame:
    """(query, near): the ``k`` nearest points of each query's group as sorted structs (distance, id).

    ``queries`` has (query, group, at) with a ``query`` of its own per row, and
    ``points`` (group, id, at). Ties go to the smaller id; ``decimals`` (up to
    9) rounds distances before they are compared. Queries of a group without
    points have no row.
    """
    first = Window.partitionBy("group", "at").orderBy("id")
    candidates = points.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).drop("place")
    levels, leaves = build_tree(candidates, dims)
    kept = _meet(near_cells(queries, levels, leaves, k, dims), leaves, k, dims, decimals)
    return kept.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("near"))


def others(near: Column, own: Column, k: int) -> Column:
    """The first ``k`` of sorted neighbours without the point itself; ``near`` holds one more than wanted."""
    return F.slice(F.filter(near, lambda n: n["id"] != own), 1, k)
