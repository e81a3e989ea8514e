"""The collaboration network between artists.

Songs are either titles (tracks with equal names are one song: the
title-level view, in which releases of a title merge) or track ids. No group
is ever collected into one task: title pairs are counted from credits per
(title, artist), in a grid of cells of two blocks of artists each; weighted
degrees come from per-title counts without forming pairs; track-id pairs are
formed inside each track's own list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.lists import list_elements
from cadence.operators.credits import ordered_pairs_in_list
from cadence.session import checkpointed


def credit_multiplicity(credits: DataFrame, materialize: bool = False) -> DataFrame:
    """(name, artist, m): how many credits an artist holds on a title.

    With ``materialize`` the counts are written once to the shared checkpoint
    folder: jobs that read them in several branches (sizes, both sides of a
    self-join) then scan the raw table and shuffle its snapshots once, not
    once per branch.
    """
    mult = credits.groupBy("name", "artist").agg(F.count(F.lit(1)).alias("m"))
    if materialize:
        mult = checkpointed(mult)
    return mult


def title_credit_totals(mult: DataFrame) -> DataFrame:
    """(name, n): credits per title."""
    return mult.groupBy("name").agg(F.sum("m").alias("n"))


#: Artists in a block, about. Two blocks meet in one task.
BLOCK_ARTISTS = 16_000
#: Blocks at least, so that a small catalog is dealt out too.
LEAST_BLOCKS = 8
#: Pairs that a task looks at together.
PAIRS_AT_ONCE = 4_000_000
#: Partners in a row at most. Rows are dealt evenly, so they should not differ much.
PARTNERS_IN_ROW = 64


def _counted_pairs(number: np.ndarray, first: np.ndarray, second: np.ndarray, credits: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """(i, j, n): places of two artists in ``number``, and the pair rows they have on the ``credits``.

    ``number`` is sorted. Artists of the ``first`` block meet those of the
    ``second``, which is the same block or one of greater numbers. Pairs come
    by i, then j.
    """
    artist, title, m = credits
    who = np.searchsorted(number, artist)
    one = (first & second).any()
    sides = np.flatnonzero(first), np.flatnonzero(second)
    place = np.zeros((2, len(number)), dtype=np.int64)
    for k, side in enumerate(sides):
        place[k][side] = np.arange(len(side))
    left = np.flatnonzero(first[who])
    left = left[np.argsort(who[left], kind="stable")]
    right = np.flatnonzero(second[who])
    right = right[np.argsort(title[right], kind="stable")]
    begin = np.searchsorted(title[right], title[left])
    matches = np.searchsorted(title[right], title[left], side="right") - begin
    until = np.cumsum(matches)
    row, column, width = place[0][who[left]], place[1][who[right]], len(sides[1])
    strip = max(1, PAIRS_AT_ONCE // max(1, width))
    for start in range(0, len(sides[0]) if width else 0, strip):
        at, end = np.searchsorted(row, [start, start + strip])
        counts = np.zeros(min(strip, len(sides[0]) - start) * width)
        while at < end:
            to = min(end, max(at + 1, np.searchsorted(until, until[at] - matches[at] + PAIRS_AT_ONCE, side="right")))
            a = np.repeat(np.arange(at, to), matches[at:to])
            b = np.arange(len(a)) - np.repeat(until[at:to] - matches[at:to] - (until[at] - matches[at]), matches[at:to]) + begin[a]
            # Sums of whole numbers are exact in doubles up to 2^53.
            counts += np.bincount((row[a] - start) * width + column[b], m[left[a]] * m[right[b]], len(counts))
            at = to
        hit = np.flatnonzero(counts)
        i, j = sides[0][start + hit // width], sides[1][hit % width]
        kept = i < j if one else slice(None)
        yield i[kept], j[kept], counts[hit][kept].astype(np.int64)


def _pairs_of_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of equal count and first artist share a row, which lists the partners in order."""
    for names, i, j, n in _pairs(batches):
        order = np.argsort(-n, kind="stable")
        i, j, n = i[order], j[order], n[order]
        runs = np.flatnonzero(np.diff(n, prepend=0) | np.diff(i, prepend=-1))
        since = np.arange(len(n)) - np.repeat(runs, np.diff(runs, append=len(n)))
        begin = np.append(np.flatnonzero(since % PARTNERS_IN_ROW == 0), len(n))
        for k in range(0, len(begin) - 1, 4_000):
            rows = begin[k : k + 4_001]
            partners = pa.ListArray.from_arrays(pa.array(rows - rows[0], pa.int32()), names.take(pa.array(j[rows[0] : rows[-1]])))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(i[rows[:-1]])), partners, pa.array(n[rows[:-1]])], names=["artist", "partners", "num_collabs"])


def _partners_of_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, names = np.zeros(0, dtype=np.int64), None
    for names, i, j, _ in _pairs(batches):
        total = np.bincount(i, minlength=len(names)) + np.bincount(j, minlength=len(names)) + (total if len(total) else 0)
    some = np.flatnonzero(total)
    if len(some):
        yield pa.RecordBatch.from_arrays([names.take(pa.array(some)), pa.array(total[some])], names=["artist", "partners"])


def _pairs(batches):
    """The counted pairs of a cell's rows, with the names of its artists."""
    cell = pa.Table.from_batches(list(batches)).combine_chunks()
    named = cell.filter(pc.is_valid(cell["name"])).sort_by("artist")
    credits = cell.filter(pc.is_valid(cell["title"]))
    names = named["name"].combine_chunks()
    arrays = tuple(credits[c].to_numpy() for c in ("artist", "title", "m"))
    for found in _counted_pairs(named["artist"].to_numpy(), named["first"].to_numpy(), named["second"].to_numpy(), arrays):
        yield names, *found


def _by_cell(credits: DataFrame, chunk: int, function, schema: str) -> DataFrame:
    """``function`` applied to the credits of every two blocks of about ``chunk`` artists.

    Two artists meet in one cell only, that of their blocks, with all titles
    they share. So a cell's results are complete, and pairs, which grow with
    the square of a title's artists, are never shuffled: each credit goes to
    as many cells as there are blocks.
    """
    mult = credit_multiplicity(credits, materialize=True)
    shared = mult.groupBy("name").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") > 1)
    titles = checkpointed(shared.select("name", F.monotonically_increasing_id().alias("title")))
    joint = mult.join(titles, "name")
    # Numbers in the order of the names, so that comparing them compares names. A block is a range of names.
    names = joint.select(F.col("artist").alias("name")).distinct()
    ranges = names.repartitionByRange(mult.select("artist").distinct().count() // chunk + LEAST_BLOCKS, "name").sortWithinPartitions("name")
    artists = checkpointed(ranges.select("name", F.spark_partition_id().cast("long").alias("block"), F.monotonically_increasing_id().alias("artist")))
    blocks = (artists.agg(F.max("block")).first()[0] or 0) + 1
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def dealt(rows: DataFrame) -> DataFrame:
        met = rows.withColumn("other", other)
        cell = F.least("block", "other") * blocks + F.greatest("block", "other")
        return met.select(cell.alias("cell"), (F.col("block") <= F.col("other")).alias("first"), (F.col("block") >= F.col("other")).alias("second"), "artist", "name", "title", "m")

    none = F.lit(None)
    numbered = joint.select(F.col("artist").alias("said"), "title", "m").join(artists.withColumnRenamed("name", "said"), "said")
    rows = dealt(numbered.select("block", "artist", none.cast("string").alias("name"), "title", "m")).unionByName(
        dealt(artists.select("block", "artist", "name", none.cast("long").alias("title"), none.cast("long").alias("m")))
    )
    return rows.groupBy("cell").applyInArrow(function, schema)


def title_pair_counts(credits: DataFrame, chunk: int = BLOCK_ARTISTS, ordered: bool = False) -> DataFrame:
    """(artist, artist2, num_collabs) over songs identified by title.

    Two credits of one title with artist < artist2 make a pair row. Counting
    (title, artist) first and summing m * m2 gives the same number as the
    plain self-join of credits. Pairs are counted per two blocks of about
    ``chunk`` artists.

    With ``ordered`` the most frequent pairs come first, then by artist and
    artist2. What is sorted are lists of partners: those of one artist and
    count hold separate ranges of names, so their first names order them.
    """
    lists = _by_cell(credits, chunk, _pairs_of_cell, "artist string, partners array<string>, num_collabs long")
    if ordered:
        lists = lists.orderBy(F.desc("num_collabs"), "artist", F.col("partners")[0])
    return lists.select("artist", F.explode("partners").alias("artist2"), "num_collabs")


def title_partner_counts(credits: DataFrame, chunk: int = BLOCK_ARTISTS) -> DataFrame:
    """(artist, num_artists_collabs): distinct partners on songs identified by title.

    Each pair is found in one cell, which only reports how many partners each
    of its artists has there.
    """
    found = _by_cell(credits, chunk, _partners_of_cell, "artist string, partners long")
    return found.groupBy("artist").agg(F.sum("partners").alias("num_artists_collabs"))


def track_pair_counts(tracks: DataFrame, list_col: str = "id_artists") -> DataFrame:
    """(artist, artist2, num_collabs) over songs identified by track.

    Pairs come from each track's own list, so a performer credited on a huge
    share of tracks adds rows to many pair keys but never a hot join key; the
    final count is a partial-then-final aggregation.
    """
    ids = list_elements(list_col)
    return (
        tracks.select(F.explode(ordered_pairs_in_list(ids)).alias("p"))
        .groupBy(F.col("p.artist").alias("artist"), F.col("p.artist2").alias("artist2"))
        .agg(F.count(F.lit(1)).alias("num_collabs"))
    )


def both_sides(pairs: DataFrame, value: str) -> DataFrame:
    """(artist, value) twice per pair row: once for each side."""
    return pairs.select(
        F.explode(F.array(F.col("artist"), F.col("artist2"))).alias("artist"), F.col(value)
    )


def weighted_degree(pairs: DataFrame) -> DataFrame:
    """(artist, num_artists_collabs): sum of num_collabs over pairs on either side."""
    return (
        both_sides(pairs, "num_collabs")
        .groupBy("artist")
        .agg(F.sum("num_collabs").cast("bigint").alias("num_artists_collabs"))
    )


def weighted_degree_from_credits(credits: DataFrame) -> DataFrame:
    """(artist, num_artists_collabs) straight from title credits, without forming pairs.

    An artist with m of a title's n credits is on m * (n - m) of that title's
    pair rows (each of its credits pairs with every credit of another
    artist), so its weighted degree is the sum of m * (n - m) over titles.
    That is one pass over the credits, where the pair rows grow with the
    square of a title's size. Artists on no pair (sum 0) are left out.
    """
    mult = credit_multiplicity(credits)
    sized = mult.join(title_credit_totals(mult), "name")
    return (
        sized.groupBy("artist")
        .agg(F.sum(F.col("m") * (F.col("n") - F.col("m"))).cast("bigint").alias("num_artists_collabs"))
        .where(F.col("num_artists_collabs") > 0)
    )


def split_by_title_size(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(solo, joint) credit rows: titles with exactly one credit, and with more.

    Each output keeps repeats, so the two together hold every credit once.
    """
    mult = credit_multiplicity(credits)
    sized = mult.join(title_credit_totals(mult), "name")
    solo = sized.where(F.col("n") == 1).select("name", "artist")
    joint = sized.where(F.col("n") >= 2).select(
        "name", "artist", F.explode(F.array_repeat(F.lit(1), F.col("m").cast("int"))).alias("_one")
    ).drop("_one")
    return solo, joint


def joint_credit_counts(credits: DataFrame) -> DataFrame:
    """(artist, num_songs_collabs): credits an artist holds on titles with 2+ credits."""
    mult = credit_multiplicity(credits)
    sized = mult.join(title_credit_totals(mult).where(F.col("n") >= 2), "name")
    return sized.groupBy("artist").agg(F.sum("m").cast("bigint").alias("num_songs_collabs"))
