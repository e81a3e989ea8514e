"""Loading delivered export files into typed tables, file by file.

Every load appends its rows to a log per kind of file and, last of all, a
report of the files it loaded. A load counts once its report is committed: one
that stops part-way leaves rows that nobody reads. For each file the newest
load that delivered it holds; nothing is rewritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.delimited import field_values
from cadence.plans.catalog import _fields_sql
from cadence.schemas import TRACK_PAIRS
from cadence.session import run_dir
from cadence.sources import exports, tables, versioned

#: Per kind of file: how its name starts, its delimiter, and its columns.
KINDS = {
    "tracks": ("tracks_t_", "_", exports.TRACK_EXPORT_TYPES),
    "artists": ("artists_t_", "_", exports.ARTIST_EXPORT_TYPES),
    "pairs": ("pairs_", ";", tuple((f.name, f.dataType) for f in TRACK_PAIRS.fields)),
}
REPORT_SCHEMA = "file string, kind string, n_loaded bigint, n_quarantined bigint, number bigint, load string"
QUARANTINE_SCHEMA = "file string, line_no bigint, line string, n_fields int, load string"


def _report(lines: DataFrame) -> DataFrame:
    """(file, kind, n_loaded, n_quarantined) of the files of a known kind."""
    kind, fits = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for name, (prefix, sep, columns) in KINDS.items():
        ours = F.col("file").startswith(prefix)
        kind = F.when(ours, F.lit(name)).otherwise(kind)
        fits = F.when(ours, F.size(field_values("line", sep)) == len(columns)).otherwise(fits)
    data = (F.col("line_no") > 1) & (F.col("line") != "")
    marked = lines.select("file", kind.alias("kind"), F.when(data, fits).alias("fits")).where(F.col("kind").isNotNull())
    return marked.groupBy("file", "kind").agg(F.count_if("fits").alias("n_loaded"), F.count_if(~F.col("fits")).alias("n_quarantined"))


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """Of each file ever delivered, the report of its newest load."""
    newest = Window.partitionBy("file").orderBy(F.desc("number"), F.desc("load"))
    reports = versioned.read_log(spark, f"{root}/reports", REPORT_SCHEMA)
    return reports.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def read_loaded(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The current rows of ``tracks``, ``artists`` or ``pairs``, or the lines in ``quarantine``."""
    if kind == "quarantine":
        schema = QUARANTINE_SCHEMA
    else:
        types = {"bag": T.ArrayType(T.StringType())}
        schema = T.StructType.fromDDL("file string, line_no bigint")
        for name, of in KINDS[kind][2]:
            schema = schema.add(name, types.get(of, of) if isinstance(of, str) else of)
        schema = schema.add("load", T.StringType())
    rows = versioned.read_log(spark, f"{root}/{kind}", schema)
    return rows.join(current_report(spark, root).select("file", "load"), ["file", "load"], "left_semi").drop("load")


def load_export_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load track, artist and pair files into the tables under ``root``; report each file's lines.

    Loading the same files again changes neither tables nor report, and a file
    delivered again with other content replaces all its earlier rows. Lines
    with a wrong number of fields are quarantined; a value that can't be read
    as its column's type is null. Loads into one ``root`` run one at a time.
    """
    root = root or run_dir(spark, "loaded_exports")
    lines = tables.export_lines(spark, base_dir)
    load, number = uuid.uuid4().hex, (versioned.last_batch(spark, f"{root}/reports") or 0) + 1
    part, mark = f"b{number:012d}", F.lit(load).alias("load")
    for kind, (prefix, sep, columns) in KINDS.items():
        rows, bad = exports.scan_typed(exports.lines_of(lines, prefix), columns, sep)
        versioned.append_part(rows.select("*", mark), f"{root}/{kind}", part)
        versioned.append_part(bad.select("*", mark), f"{root}/quarantine", part)
    versioned.append_part(_report(lines).select("*", F.lit(number).cast("long").alias("number"), mark), f"{root}/reports", part)
    return current_report(spark, root).select("file", "kind", "n_loaded", "n_quarantined")


def _kind_sql(prefix: str, kind: str, sep: str, width: int) -> str:
    data = "line_no > 1 AND line <> ''"
    return f"""SELECT file, '{kind}' AS kind, count(*) FILTER ({data} AND len({_fields_sql(sep)}) = {width}) AS n_loaded,
  count(*) FILTER ({data} AND len({_fields_sql(sep)}) <> {width}) AS n_quarantined
FROM export_lines WHERE starts_with(file, '{prefix}') GROUP BY file"""


LOAD_EXPORT_FILES_SQL = " UNION ALL ".join(_kind_sql(prefix, kind, sep, len(columns)) for kind, (prefix, sep, columns) in KINDS.items())
