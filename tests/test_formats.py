"""List text, bag text and delimited files: parsing rules and exact round trips."""

import pytest
from pyspark.sql import functions as F
from cadence.functions.lists import parse_bag, parse_list_text, parse_list_text_legacy, render_bag

SKIP = object()

# (text, strict parse, legacy parse) for hand-picked list texts; SKIP leaves
# the legacy result unchecked.
LIST_CASES = [
    ("['a', 'b']", ["a", "b"], ["a", "b"]),
    ("[]", [], [""]),
    ("['x, y']", ["x, y"], ["x", "y"]),
    ("[\"O'Neil\"]", ["O'Neil"], ["\"O'Neil\""]),
    ("['a [live]', 'b']", ["a [live]", "b"], ["live]", "b"]),
    (r"['it\'s']", ["it's"], SKIP),
    (r"['a\\b']", ["a\\b"], SKIP),
    ("['']", [""], [""]),
    ("[ 'a']", None, SKIP),
    ("['a',  'b']", ["a", "b"], SKIP),
    ("['a'", None, SKIP),
    ("nan", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("text,strict,legacy", LIST_CASES)
def test_list_text(spark, text, strict, legacy):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_list_text("t").alias("s"), parse_list_text_legacy("t").alias("l")).first()
    assert got["s"] == strict
    if legacy is not SKIP:
        assert got["l"] == legacy


def test_bags(spark):
    rows = [(["a", "b"],), ([],), (None,), (["x y", "(z)"],)]
    df = spark.createDataFrame(rows, "a array<string>").select(render_bag("a").alias("b"))
    assert [r[0] for r in df.collect()] == ["{(a),(b)}", "{()}", "()", "{(x y),((z))}"]
    back = df.select(parse_bag("b").alias("a")).collect()
    assert [r[0] for r in back] == [["a", "b"], [], None, ["x y", "(z)"]]


def test_bag_export_round_trip(spark, small, tmp_path):
    from cadence.plans import catalog
    from cadence.sources import tables

    out = str(tmp_path / "bags")
    written = catalog.export_bag_catalog(spark, small, out)
    raw = tables.raw_tracks(spark, small)
    assert written.count() == raw.count()
    typed = catalog.typed_tracks(raw).drop("release_day", "exported_at", "ingested_at")
    back = catalog.read_bag_export(spark, out)
    # bag text cannot hold an element containing "),(" or an empty element
    safe = typed.where(
        ~F.exists(F.coalesce("artists", F.array()), lambda x: x.contains("),(") | (x == ""))
        & ~F.exists(F.coalesce("id_artists", F.array()), lambda x: x.contains("),(") | (x == ""))
    )
    cols = back.columns
    assert safe.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert back.count() == typed.count()


def test_pair_files_convert_and_read_back(spark, small, tmp_path):
    from cadence.plans import catalog
    from cadence.sources import exports, files, tables

    # Write the pair export lines back out as ';' files, convert them to '_'
    # and read both: every field's text must survive.
    lines = exports.lines_of(tables.export_lines(spark, small), "pairs_")
    src = str(tmp_path / "semi")
    lines.where(F.col("line") != "").orderBy("file", "line_no").select("line").coalesce(1).write.text(src)
    dst = str(tmp_path / "under")
    written = files.convert_delimited_files(spark, src, dst, ";", "_")
    back = spark.read.options(**files.TEXT_OPTIONS, sep="_", header="true").csv(dst)
    assert written.columns == back.columns and written.columns[0] == "id"
    assert written.exceptAll(back).count() == 0 and back.count() == written.count()
    scanned = catalog.scan_pair_exports(spark, small).drop("file", "line_no")
    typed = back.select(*[F.col(c).try_cast("double").alias(c) if c not in ("id", "id2") else F.col(c) for c in back.columns])
    assert scanned.exceptAll(typed).count() == 0


def test_bag_export_keeps_empty_text(spark, tmp_path):
    from cadence.plans import catalog
    from tests.conftest import track, write_tables

    # Made-up tracks: an empty title, a title with the delimiter, a null title.
    rows = [track("t1", "", "['']", "['x']"), track("t2", "a_b", "['A']", "['a']"), track("t3", None, None, None)]
    base = write_tables(spark, tmp_path / "in", raw_tracks=rows)
    got = {r["id"]: (r["name"], r["artists"]) for r in catalog.export_bag_catalog(spark, base, str(tmp_path / "out")).collect()}
    assert got == {"t1": ("", "{()}"), "t2": ("a_b", "{(A)}"), "t3": (None, "()")}


def test_converted_files_keep_line_order(spark, small, tmp_path):
    import glob
    import os

    from cadence.plans import catalog

    out = str(tmp_path / "conv")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        rows = catalog.convert_pair_delimiter(spark, small, out).orderBy("file", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append(r["line"])
    for name, lines in by_file.items():
        parts = sorted(glob.glob(os.path.join(out, f"file={name}", "part-*")))
        written = [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]
        assert written == lines
        assert written[0].startswith("id_")


def test_long_lists_parse(spark):
    text = "[" + ", ".join(f"'n{i}'" for i in range(50_000)) + "]"
    assert spark.createDataFrame([(text,)], "t string").select(F.size(parse_list_text("t"))).first()[0] == 50_000


@pytest.mark.parametrize("values", [None, "123;n/a", "123;0.5"])
def test_pair_columns_have_fixed_types(spark, tmp_path, values):
    from cadence.plans.catalog import scan_pair_exports
    from tests.conftest import write_tables

    # Made-up lines: a header alone, an unreadable number, an id of digits.
    lines = [{"file": "pairs_a.csv", "line_no": i + 1, "line": t} for i, t in enumerate(["id;danceability", values]) if t]
    got = scan_pair_exports(spark, write_tables(spark, tmp_path, export_lines=lines))
    assert dict(got.dtypes)["id"] == "string" and dict(got.dtypes)["danceability"] == "double"
