"""Delimited export files delivered as a table of text lines.

``export_lines`` holds one row per line of each export file, with the file
name and the 1-based line number. Parsing lines with native expressions keeps
the work distributed by line and gives exact control over quoting, field
counts and number formats, which a file reader would apply differently per
file. Lines that do not have the expected number of fields go to quarantine
with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.delimited import (
    empty_to_null,
    field_values,
    join_fields,
    to_double,
    to_whole_int,
)
from cadence.functions.lists import parse_bag
from pyspark.sql import types as T

from cadence.schemas import ARTIST_COLUMNS, TRACK_COLUMNS

BOM = "﻿"

# Columns of each export kind, in file order, with the type each field is read as.
# In the files, list columns are bags, and whole numbers may carry ".0".
TRACK_EXPORT_TYPES = tuple(
    (n, "bag" if n in ("artists", "id_artists") else t) for n, t in TRACK_COLUMNS
)
ARTIST_EXPORT_TYPES = tuple(
    (n, "bag" if n == "genres" else (T.IntegerType() if n == "followers" else t))
    for n, t in ARTIST_COLUMNS
)


def lines_of(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix``."""
    return lines.where(F.col("file").startswith(prefix))


def typed_value(raw: Column, kind) -> Column:
    if kind == "bag":
        return parse_bag(empty_to_null(raw))
    if isinstance(kind, T.IntegerType):
        return to_whole_int(raw)
    if isinstance(kind, T.DoubleType):
        return to_double(raw)
    return empty_to_null(raw)


def split_data_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Data lines (header line and empty lines dropped) with their field values."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file", "line_no", "line", field_values("line", sep).alias("fields")
    )


def scan_typed(lines: DataFrame, columns, sep: str = "_") -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): typed rows of lines with exactly ``len(columns)`` fields.

    Values map to columns by position; numbers are read leniently (bad text is
    null, never an error). Lines with another field count are returned in
    ``quarantine`` as (file, line_no, line, n_fields).
    """
    split = split_data_lines(lines, sep)
    width = len(columns)
    good = split.where(F.size("fields") == width).select(
        "file",
        "line_no",
        *[typed_value(F.col("fields")[i], kind).alias(name) for i, (name, kind) in enumerate(columns)],
    )
    bad = split.where(F.size("fields") != width).select(
        "file", "line_no", "line", F.size("fields").alias("n_fields")
    )
    return good, bad


def header_names(lines: DataFrame, sep: str) -> DataFrame:
    """(file, names): the header line of each file split into column names."""
    head = lines.where(F.col("line_no") == 1).select(
        "file", F.regexp_replace("line", "^" + BOM, "").alias("line")
    )
    return head.select("file", field_values("line", sep).alias("names"))


def rewrite_delimiter(lines: DataFrame, src_sep: str, dst_sep: str) -> DataFrame:
    """(file, line_no, line) with every non-empty line re-delimited.

    A byte-order mark at the start of a file's first line is dropped. Fields
    keep their exact characters; a field holding ``dst_sep`` or ``"`` is
    quoted with inner quotes doubled.
    """
    text = F.when(
        F.col("line_no") == 1, F.regexp_replace("line", "^" + BOM, "")
    ).otherwise(F.col("line"))
    return (
        lines.where(F.col("line") != "")
        .select("file", "line_no", text.alias("line"))
        .select("file", "line_no", join_fields(field_values("line", src_sep), dst_sep).alias("line"))
    )

