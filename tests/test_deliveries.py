"""Export files load once, are replaced when delivered again, and bad lines are kept apart."""

from cadence.plans import catalog
from tests.conftest import write_tables

HEADER = "id_followers_genres_name_popularity"


def _lines(file, *lines):
    """Made-up lines of an artist export file."""
    return [{"file": file, "line_no": i + 1, "line": text} for i, text in enumerate((HEADER, *lines))]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_untyped_scan_keeps_text(spark, tmp_path):
    base = write_tables(spark, tmp_path / "in", export_lines=_lines("artists_t_1", 'a1_4.0_{(a),(b)}_"A_""B"""_n/a', "bad_line"))
    out, bad = str(tmp_path / "artists"), str(tmp_path / "bad")
    assert catalog.scan_untyped_exports(spark, base, out, bad).isEmpty()
    assert _rows(spark.read.parquet(out)) == [("artists_t_1", 2, "a1", "4.0", "{(a),(b)}", 'A_"B"', "n/a")]
    assert _rows(spark.read.parquet(bad)) == [("artists_t_1", 3, "bad_line", 2)]


def test_delimited_files_quarantine_bad_lines(spark, tmp_path):
    from pyspark.sql import types as T

    from cadence.sources.files import read_delimited

    (tmp_path / "in.txt").write_text("id_n\na_1\nb\nc_2_3\nd_x\n")
    rows, bad = read_delimited(spark, str(tmp_path / "in.txt"), [("id", T.StringType()), ("n", T.IntegerType())])
    assert _rows(rows.where("n is not null")) == [("a", 1)] and rows.count() == 2
    assert _rows(bad.select("line", "first_value")) == [("b", "b"), ("c_2_3", "c")]
