"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from cadence.schemas import TABLES
from cadence.session import local_session

TABLE_NAMES = ("raw_tracks", "raw_artists", "export_lines", "track_pairs", "roles", "ratings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.001") -> str:
    return f"{data_root()}/sf{scale}"


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="cadence-tests")
    yield s


@pytest.fixture(scope="session")
def small():
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def medium():
    return sf_dir("0.01")


def duck(base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        p = f"{base_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((0, round(x, 3)) if isinstance(x, float) and not math.isnan(x) else (1, repr(x)) for x in r)


def rows_close(a, b, tol: float = 1e-6) -> bool:
    """Order-insensitive equality of row lists, floats within ``tol``."""
    a = [_norm(tuple(r)) for r in a]
    b = [_norm(tuple(r)) for r in b]
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=_key), sorted(b, key=_key)):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not (math.isclose(u, v, rel_tol=tol, abs_tol=tol) or (math.isnan(u) and math.isnan(v))):
                    return False
            elif u != v:
                return False
    return True


def assert_matches_sql(df, sql: str, base_dir: str, ordered: bool = False):
    """The Spark result equals the SQL run in DuckDB over the same tables."""
    got = [tuple(r) for r in df.collect()]
    want = duck(base_dir).sql(sql).fetchall()
    assert len(got) > 0 or len(want) == 0
    assert rows_close(got, want), f"{len(got)} rows vs {len(want)} expected"
    if ordered:
        assert [_norm(r) for r in got] == [_norm(r) for r in want]


def at(day: int, hour: int = 0) -> dt.datetime:
    """A UTC timestamp in January 2026, for made-up snapshot rows."""
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def track(id, name, artists, id_artists, exported=1, **kw):
    """A made-up raw_tracks row; unspecified columns are null or plain defaults."""
    row = {c.name: None for c in TABLES["raw_tracks"].fields}
    row.update(
        id=id, name=name, artists=artists, id_artists=id_artists,
        exported_at=at(exported), ingested_at=at(exported, 1), popularity=10, explicit=0,
    )
    row.update(kw)
    return row


def write_tables(spark, folder, **tables) -> str:
    """Store made-up rows as ``<name>.parquet`` under ``folder``; return the folder."""
    for name, rows in tables.items():
        schema = TABLES[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
