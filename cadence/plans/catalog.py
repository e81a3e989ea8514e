"""Catalog preparation, export and import jobs, and quick looks at the catalog."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.dates import release_day
from cadence.functions.delimited import empty_to_null, to_double, whole_double_to_int
from cadence.functions.lists import parse_list_text, parse_list_text_legacy, render_bag
from cadence.operators.credits import aligned_credits as zip_credits
from cadence.operators.credits import credit_positions
from cadence.plans import sqltext as q
from cadence.plans.common import current_artists, current_tracks
from cadence.schemas import ARTIST_COLUMNS, FEATURES, RAW_TRACKS, TRACK_COLUMNS, TRACK_PAIRS
from cadence.session import run_dir, stored
from cadence.sources import exports, tables

# Options of the bag export: '_'-delimited, header line, fields holding the
# delimiter or a quote quoted with inner quotes doubled, nulls as empty
# fields, and values written exactly (no trimming).
BAG_EXPORT_OPTIONS = {
    "sep": "_",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "gzip",
}


def typed_tracks(raw: DataFrame, legacy: bool = False) -> DataFrame:
    """Raw track rows with list columns as arrays and a parsed ``release_day``.

    ``legacy=True`` uses the legacy comma tokenisation (see
    ``parse_list_text_legacy``), to reproduce exports made with it.
    """
    parse = parse_list_text_legacy if legacy else parse_list_text
    cols = []
    for f in raw.schema.fields:
        if f.name in ("artists", "id_artists"):
            cols.append(parse(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
        if f.name == "release_date":
            cols.append(release_day("release_date").alias("release_day"))
    return raw.select(*cols)


def typed_artists(raw: DataFrame) -> DataFrame:
    """Raw artist rows with genres as an array and followers as a whole int."""
    return raw.select(
        "id",
        whole_double_to_int(F.col("followers")).alias("followers"),
        parse_list_text("genres").alias("genres"),
        "name",
        "popularity",
        "exported_at",
    )


def prepare_tracks(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, legacy: bool = False
) -> DataFrame:
    """Every raw track row typed and stored as Parquet; returns the stored table."""
    out = out_dir or run_dir(spark, "prepared_tracks")
    typed_tracks(tables.raw_tracks(spark, base_dir), legacy).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def prepare_artists(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw artist row typed and stored as Parquet; returns the stored table."""
    out = out_dir or run_dir(spark, "prepared_artists")
    typed_artists(tables.raw_artists(spark, base_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def bag_rows(raw: DataFrame) -> DataFrame:
    """The 20 track columns with list columns rendered as bag text."""
    return raw.select(
        *[
            render_bag(parse_list_text(n)).alias(n) if n in ("artists", "id_artists") else F.col(n)
            for n, _ in TRACK_COLUMNS
        ]
    )


def export_bag_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracks as gzip-compressed '_'-delimited text with a header; returns what the files hold."""
    out = out_dir or run_dir(spark, "bag_export")
    bag_rows(tables.raw_tracks(spark, base_dir)).write.mode("errorifexists").options(
        **BAG_EXPORT_OPTIONS
    ).csv(out)
    schema = ", ".join(f"`{n}` {'string' if n in ('artists', 'id_artists') else t.simpleString()}"
                       for n, t in TRACK_COLUMNS)
    # read back so that only unquoted empty fields are null (see TSV_READ_OPTIONS)
    read_opts = {k: v for k, v in BAG_EXPORT_OPTIONS.items() if k != "compression"}
    read_opts.update(multiLine="true", nullValue="\u0000", emptyValue="")
    return spark.read.schema(schema).options(**read_opts).csv(out)


def read_bag_export(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed track rows from '_'-delimited bag files such as ``export_bag_catalog`` writes; bad lines quarantined."""
    from cadence.sources.files import read_delimited

    rows, bad = read_delimited(spark, path, exports.TRACK_EXPORT_TYPES, "_")
    bad.write.mode("errorifexists").parquet(quarantine_dir or run_dir(spark, "bag_quarantine"))
    return rows


def _scan(spark, base_dir, prefix, columns, quarantine_dir, name):
    lines = exports.lines_of(tables.export_lines(spark, base_dir), prefix)
    rows, bad = exports.scan_typed(lines, columns, "_")
    out = quarantine_dir or run_dir(spark, name)
    bad.write.mode("errorifexists").parquet(out)
    return rows


def scan_track_exports(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows of the '_'-delimited track export files; bad lines quarantined."""
    return _scan(spark, base_dir, "tracks_t_", exports.TRACK_EXPORT_TYPES, quarantine_dir, "track_export_quarantine")


def scan_artist_exports(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows of the '_'-delimited artist export files; bad lines quarantined."""
    return _scan(spark, base_dir, "artists_t_", exports.ARTIST_EXPORT_TYPES, quarantine_dir, "artist_export_quarantine")


def scan_untyped_exports(
    spark: SparkSession, base_dir: str, artists_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Track export lines by column name only, every value kept as the text delivered.

    Artist lines are stored the same way as a table in ``artists_dir``, and
    lines of either kind with a wrong number of fields in ``quarantine_dir``.
    """
    lines = tables.export_lines(spark, base_dir)

    def as_text(prefix, columns):
        return exports.scan_typed(exports.lines_of(lines, prefix), [(n, T.StringType()) for n, _ in columns], "_")

    tracks, bad_tracks = as_text("tracks_t_", TRACK_COLUMNS)
    artists, bad_artists = as_text("artists_t_", ARTIST_COLUMNS)
    artists.write.mode("errorifexists").parquet(artists_dir or run_dir(spark, "untyped_artists"))
    bad_tracks.union(bad_artists).write.mode("errorifexists").parquet(quarantine_dir or run_dir(spark, "untyped_quarantine"))
    return tracks


def scan_pair_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the ';'-delimited pair files, named by their header and typed by their values.

    Column names come from the header line (all files must share it). Ids are
    text and audio features doubles, whatever a delivery holds; a feature that
    is no number is null. A column of another name is read as double when
    every non-empty value in it reads as a number, and stays text otherwise.
    """
    lines = exports.lines_of(tables.export_lines(spark, base_dir), "pairs_")
    headers = exports.header_names(lines, ";").select("names").distinct().collect()
    if not headers:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACK_PAIRS.fields)
        return spark.createDataFrame([], f"file string, line_no bigint, {cols}")
    if len(headers) != 1:
        raise ValueError(f"pair files disagree on their header: {len(headers)} variants")
    names = list(headers[0]["names"])
    split = exports.split_data_lines(lines, ";")
    # a short line leaves its missing fields null; extra fields are ignored
    raw = split.select("file", "line_no", *[F.get("fields", i).alias(n) for i, n in enumerate(names)])
    known = {f.name: f.dataType.simpleString() == "double" for f in TRACK_PAIRS.fields}
    other = [n for n in names if n not in known]
    checks = [F.coalesce(F.bool_and((F.col(n) == "") | to_double(F.col(n)).isNotNull()), F.lit(False)).alias(n) for n in other]
    numeric = known | (raw.agg(*checks).first().asDict() if other else {})
    return raw.select(
        "file",
        "line_no",
        *[(to_double(n) if numeric[n] else empty_to_null(n)).alias(n) for n in names],
    )


def convert_pair_delimiter(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair files rewritten with '_' as delimiter, one output folder per input file.

    Lines are range-partitioned on (file, line number) and sorted within each
    task, so a very large input file is written by many tasks at once; its
    part files, taken in name order, hold its lines in order, header first.
    """
    out = out_dir or run_dir(spark, "pairs_underscore")
    lines = exports.lines_of(tables.export_lines(spark, base_dir), "pairs_")
    converted = exports.rewrite_delimiter(lines, ";", "_")
    (
        converted.repartitionByRange("file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
        .write.mode("errorifexists")
        .partitionBy("file")
        .text(out)
    )
    return converted


def first_ids_by(raw: DataFrame, order_col, n: int) -> list[str]:
    """The ``n`` distinct ids with the smallest ``order_col`` (a function of the id), ties by id.

    Each task keeps only its smallest rows (a bounded top-k, no shuffle of
    the table); repeated snapshots of an id can crowd the list, so the window
    widens until it holds ``n`` distinct ids or the whole table.
    """
    ranked = raw.select("id", order_col.alias("_o")).where(F.col("id").isNotNull())
    width, total = 4 * n, None
    while True:
        rows = ranked.orderBy("_o", "id").limit(width).collect()
        ids: list[str] = []
        for r in rows:
            # equal ids have equal keys, so their rows are adjacent
            if not ids or ids[-1] != r["id"]:
                ids.append(r["id"])
        if len(ids) >= n or len(rows) < width:
            return ids[:n]
        total = total if total is not None else ranked.count()
        if width >= total:
            return ids[:n]
        width *= 4


def _current_of(spark: SparkSession, base_dir: str, ids: list[str]) -> DataFrame:
    """Newest snapshots of a few ids; the id filter reaches the Parquet scan."""
    from cadence.operators.snapshots import latest

    return latest(tables.raw_tracks(spark, base_dir).where(F.col("id").isin(ids)))


def head_tracks(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` current tracks with the smallest ids."""
    ids = first_ids_by(tables.raw_tracks(spark, base_dir), F.col("id"), n)
    return (
        _current_of(spark, base_dir, ids)
        .select("id", "name", "popularity", "artists", "id_artists", "release_date", "exported_at")
        .orderBy("id")
    )


def sample_tracks(spark: SparkSession, base_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Exactly ``n`` current tracks: those with the smallest MD5 digests of ``seed:id``.

    The digest depends only on the id, so the sample is chosen from the ids
    alone and only the chosen tracks' snapshots are read in full.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id")))
    ids = first_ids_by(tables.raw_tracks(spark, base_dir), digest, n)
    return _current_of(spark, base_dir, ids).select("id", "name")


def search_tracks_by_artist(spark: SparkSession, base_dir: str, pattern: str = "Lumbre del") -> DataFrame:
    """Current tracks whose raw artists text matches a regular expression."""
    return current_tracks(spark, base_dir).where(F.col("artists").rlike(pattern)).select(
        "id", "name", "artists"
    )


def search_tracks_by_artist_id(spark: SparkSession, base_dir: str, artist_id: str = "6iC2yGhFgW1FiNVnIoefFk") -> DataFrame:
    """Current tracks that credit an artist id."""
    return current_tracks(spark, base_dir).where(F.col("id_artists").contains(artist_id)).select(
        "id", "name", "artists", "id_artists", "release_date", "popularity"
    )


def song_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks with the song they are a version of: same artists, same title up to the first ' - '.

    Versions are counted per song before the songs meet their tracks again, so
    no song's tracks are gathered in one place.
    """
    title = F.translate(F.trim(F.substring_index("name", " - ", 1)), ascii_uppercase, ascii_lowercase)
    tracks = current_tracks(spark, base_dir).select("id", title.alias("title"), F.array_sort(F.array_distinct(parse_list_text("id_artists"))).alias("by"))
    tracks = tracks.where(F.col("title").isNotNull() & (F.size("by") > 0))
    songs = tracks.groupBy("title", "by").agg(F.min("id").alias("song_id"), F.count(F.lit(1)).alias("n_versions"))
    return tracks.join(songs, ["title", "by"]).select("id", "song_id", "n_versions")


def lineup_track_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track ids grouped under their exact artist line-up.

    Line-ups are compared as whole arrays. The ids of a line-up are the
    result itself, so they are gathered with ``collect_list`` (partially per
    task) and sorted.
    """
    tracks = current_tracks(spark, base_dir).select("id", parse_list_text("artists").alias("artists"))
    return (
        tracks.where(F.col("artists").isNotNull())
        .groupBy("artists")
        .agg(F.sort_array(F.collect_list("id")).alias("track_ids"), F.count(F.lit(1)).alias("n"))
    )


def aligned_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per position of a track's zipped artist-id and artist-name lists."""
    return zip_credits(current_tracks(spark, base_dir).select("id", "artists", "id_artists"))


def credits_with_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credit with its current artist's name, followers and popularity, if known.

    The artists are stored first, so that the join can split a prolific artist's credits.
    """
    credits = credit_positions(current_tracks(spark, base_dir).select("id", "id_artists"))
    artists = current_artists(spark, base_dir).select(
        F.col("id").alias("id_artist"), "name", "followers", "popularity"
    )
    return credits.join(stored(artists, "current_artists"), "id_artist", "left").select(
        "track_id", "position", "id_artist", "name", "followers", "popularity"
    )


def artists_with_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current artists without a zero follower count; missing counts stay."""
    return (
        current_artists(spark, base_dir)
        .where(~F.col("followers").eqNullSafe(0))
        .select("id", "name", "followers")
    )


def _typed_tracks_sql(source: str) -> str:
    cols = []
    for f in RAW_TRACKS.fields:
        if f.name in ("artists", "id_artists"):
            cols.append(f"{q.parse_list(f.name)} AS {f.name}")
        else:
            cols.append(f'"{f.name}"')
        if f.name == "release_date":
            cols.append(f"{_RELEASE_DAY_SQL} AS release_day")
    return f"SELECT {', '.join(cols)} FROM {source}"


_RELEASE_DAY_SQL = """(CASE WHEN left(release_date, 4) = '0000' THEN NULL
  WHEN regexp_full_match(release_date, '[0-9]{4}') THEN try_strptime(release_date || '-01-01', '%Y-%m-%d')::DATE
  WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') THEN try_strptime(release_date || '-01', '%Y-%m-%d')::DATE
  WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE
  END)"""

PREPARE_TRACKS_SQL = _typed_tracks_sql("raw_tracks")

PREPARE_ARTISTS_SQL = f"""SELECT id,
  CASE WHEN followers BETWEEN -2147483648 AND 2147483647 AND followers = floor(followers)
       THEN followers::INTEGER END AS followers,
  {q.parse_list('genres')} AS genres, name, popularity, exported_at FROM raw_artists"""


def _bag_sql(x: str) -> str:
    return f"coalesce('{{(' || array_to_string({q.parse_list(x)}, '),(') || ')}}', '()')"


EXPORT_BAG_CATALOG_SQL = "SELECT " + ", ".join(
    _bag_sql(n) + f" AS {n}" if n in ("artists", "id_artists") else f'"{n}"' for n, _ in TRACK_COLUMNS
) + " FROM raw_tracks"

HEAD_TRACKS_SQL = f"""WITH {q.CURRENT_TRACKS}
SELECT id, name, popularity, artists, id_artists, release_date, exported_at
FROM current_tracks ORDER BY id LIMIT 5"""

SAMPLE_TRACKS_SQL = f"""WITH {q.CURRENT_TRACKS}
SELECT id, name FROM current_tracks ORDER BY md5('42:' || id), id LIMIT 50"""

SEARCH_TRACKS_BY_ARTIST_SQL = f"""WITH {q.CURRENT_TRACKS}
SELECT id, name, artists FROM current_tracks WHERE regexp_matches(artists, 'Lumbre del')"""

SEARCH_TRACKS_BY_ARTIST_ID_SQL = f"""WITH {q.CURRENT_TRACKS}
SELECT id, name, artists, id_artists, release_date, popularity
FROM current_tracks WHERE contains(id_artists, '6iC2yGhFgW1FiNVnIoefFk')"""

SONG_VERSIONS_SQL = f"""WITH {q.CURRENT_TRACKS},
t AS (SELECT id, translate(trim(string_split(name, ' - ')[1], ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS title,
  list_sort(list_distinct({q.elements('id_artists')})) AS ids FROM current_tracks WHERE name IS NOT NULL)
SELECT id, min(id) OVER s AS song_id, count(*) OVER s AS n_versions
FROM t WHERE len(ids) > 0 WINDOW s AS (PARTITION BY title, ids)"""

LINEUP_TRACK_GROUPS_SQL = f"""WITH {q.CURRENT_TRACKS}
SELECT {q.parse_list('artists')} AS artists, list_sort(list(id)) AS track_ids, count(*)::BIGINT AS n
FROM current_tracks WHERE {q.parse_list('artists')} IS NOT NULL GROUP BY 1"""

ALIGNED_CREDITS_SQL = f"""WITH {q.CURRENT_TRACKS},
t AS (SELECT id, {q.elements('id_artists')} AS ids, {q.elements('artists')} AS names FROM current_tracks)
SELECT id, k::INTEGER AS position, ids[k] AS id_artist, names[k] AS artist
FROM t, range(1, greatest(len(ids), len(names)) + 1) r(k)"""

CREDITS_WITH_ARTISTS_SQL = f"""WITH {q.CURRENT_TRACKS}, {q.CURRENT_ARTISTS},
t AS (SELECT id, {q.elements('id_artists')} AS ids FROM current_tracks),
c AS (SELECT id AS track_id, k::INTEGER AS position, ids[k] AS id_artist FROM t, range(1, len(ids) + 1) r(k))
SELECT c.track_id, c.position, c.id_artist, a.name, a.followers, a.popularity
FROM c LEFT JOIN current_artists a ON a.id = c.id_artist"""

ARTISTS_WITH_FOLLOWERS_SQL = f"""WITH {q.CURRENT_ARTISTS}
SELECT id, name, followers FROM current_artists WHERE followers IS NULL OR followers <> 0"""


def _fields_sql(sep: str) -> str:
    field = f'"(?:[^"]|"")*"|[^{sep}]*'
    return (
        f"list_transform(regexp_extract_all('{sep}' || line, '{sep}({field.replace(chr(39), chr(39) * 2)})', 1, 's'), "
        "lambda f: CASE WHEN len(f) >= 2 AND f[1] = '\"' AND f[-1] = '\"' "
        "THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)"
    )


def _typed_sql(expr: str, kind) -> str:
    if kind == "bag":
        return (
            f"(CASE WHEN regexp_full_match(nullif({expr}, ''), '\\{{\\(.*\\)\\}}', 's') THEN "
            f"list_filter(string_split(regexp_extract(nullif({expr}, ''), '^\\{{\\((.*)\\)\\}}$', 1, 's'), '),('), lambda x: x <> '') END)"
        )
    if isinstance(kind, T.IntegerType):
        d = _decimal_sql(expr)
        return f"(CASE WHEN {d} BETWEEN -2147483648 AND 2147483647 AND {d} = floor({d}) THEN {d}::INTEGER END)"
    if isinstance(kind, T.DoubleType):
        return _decimal_sql(expr)
    return f"nullif({expr}, '')"


def _decimal_sql(expr: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def _scan_sql(prefix: str, columns) -> str:
    sel = ", ".join(_typed_sql(f"fields[{i + 1}]", kind) + f' AS "{n}"' for i, (n, kind) in enumerate(columns))
    return f"""WITH s AS (SELECT file, line_no, {_fields_sql('_')} AS fields FROM export_lines
  WHERE starts_with(file, '{prefix}') AND line_no > 1 AND line <> '')
SELECT file, line_no, {sel} FROM s WHERE len(fields) = {len(columns)}"""


SCAN_TRACK_EXPORTS_SQL = _scan_sql("tracks_t_", exports.TRACK_EXPORT_TYPES)
SCAN_ARTIST_EXPORTS_SQL = _scan_sql("artists_t_", exports.ARTIST_EXPORT_TYPES)
SCAN_UNTYPED_EXPORTS_SQL = _scan_sql("tracks_t_", [(n, T.StringType()) for n, _ in TRACK_COLUMNS])

SCAN_PAIR_EXPORTS_SQL = f"""WITH s AS (SELECT file, line_no, {_fields_sql(';')} AS fields FROM export_lines
  WHERE starts_with(file, 'pairs_') AND line_no > 1 AND line <> '')
SELECT file, line_no, {", ".join(
    (f"nullif(fields[{i + 1}], '') AS {n}" if n in ("id", "id2") else f"{_decimal_sql(f'fields[{i + 1}]')} AS {n}")
    for i, n in enumerate(["id", *FEATURES, "id2", *[f + "2" for f in FEATURES]])
)} FROM s"""

CONVERT_PAIR_DELIMITER_SQL = f"""WITH s AS (
  SELECT file, line_no, CASE WHEN line_no = 1 THEN regexp_replace(line, '^{exports.BOM}', '') ELSE line END AS line
  FROM export_lines WHERE starts_with(file, 'pairs_') AND line <> '')
SELECT file, line_no, array_to_string(list_transform({_fields_sql(';')},
  lambda v: CASE WHEN contains(v, '_') OR contains(v, '"') THEN '"' || replace(v, '"', '""') || '"' ELSE v END), '_') AS line
FROM s"""
