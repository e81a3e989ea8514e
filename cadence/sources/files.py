"""Delimited text files on disk: typed reads and delimiter conversion.

Spark's CSV reader does the file handling (splits, compression, a header
line per file, quoted fields with doubled quotes); fields are read as text and
typed with the same rules as export lines, so a file and its lines parse
alike: bags become arrays, whole numbers may carry ``.0``, unreadable numbers
are null, empty text is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.exports import typed_value

TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def read_delimited(spark: SparkSession, path: str, columns, sep: str = "_", header: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of delimited files under ``path``, columns bound by position.

    ``columns`` is a sequence of (name, kind) where kind is a Spark type or
    ``"bag"``. Lines with a wrong number of fields are returned in
    ``quarantine`` as (file, line, first_value).
    """
    text_schema = ", ".join(f"`{n}` string" for n, _ in columns)
    raw = (
        spark.read.schema(f"{text_schema}, _line string")
        .options(**TEXT_OPTIONS, sep=sep, header=str(header).lower(), mode="PERMISSIVE", columnNameOfCorruptRecord="_line")
        .csv(path)
    )
    # Spark reads a bad line's text only beside another column of the file, so each filter names one.
    first = F.col(columns[0][0])
    named = F.length(F.coalesce(first, F.lit(""))) >= 0
    rows = raw.where(F.col("_line").isNull() & named).select(*[typed_value(F.col(n), kind).alias(n) for n, kind in columns])
    bad = raw.where(F.col("_line").isNotNull() & named).select(
        F.input_file_name().alias("file"), F.col("_line").alias("line"), first.alias("first_value")
    )
    return rows, bad


def convert_delimited_files(spark: SparkSession, src: str, dst: str, src_sep: str = ";", dst_sep: str = "_", header: bool = True) -> DataFrame:
    """Rewrite delimited files with another delimiter, every field's text kept exactly.

    Fields are read and written as text, so numbers keep their digits; a
    field holding the new delimiter or a quote is quoted. Returns the rows
    written. A leading byte-order mark on the header is dropped.
    """
    raw = spark.read.options(**TEXT_OPTIONS, sep=src_sep, header=str(header).lower()).csv(src)
    clean = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    clean.write.mode("errorifexists").options(**TEXT_OPTIONS, sep=dst_sep, header=str(header).lower()).csv(dst)
    return clean
