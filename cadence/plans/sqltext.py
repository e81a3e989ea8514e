"""SQL fragments for the DuckDB statements that check the Spark plans.

DuckDB's regular expressions are RE2, so the list grammar is spelled
without possessive loops here; it accepts the same texts.
"""

ELEMENT_RE2 = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
LIST_RE2 = r"\[(?:(?:" + ELEMENT_RE2 + r")(?:, *(?:" + ELEMENT_RE2 + r"))*)?\]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def is_list(x: str) -> str:
    return f"regexp_full_match({x}, {_q(LIST_RE2)}, 's')"


def parse_list(x: str) -> str:
    """List text to a list of strings; null for null or malformed text."""
    return (
        f"(CASE WHEN {is_list(x)} THEN list_transform("
        f"regexp_extract_all({x}, {_q(ELEMENT_RE2)}, 0, 's'), "
        f"lambda e: regexp_replace(e[2:-2], {_q(chr(92) + chr(92) + '(.)')}, {_q(chr(92) + '1')}, 'gs')) END)"
    )


def elements(x: str) -> str:
    """Parsed list, empty for null or malformed text."""
    return f"coalesce({parse_list(x)}, []::VARCHAR[])"


CURRENT_TRACKS = """current_tracks AS (
  SELECT * FROM raw_tracks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1
)"""

CURRENT_ARTISTS = """current_artists AS (
  SELECT * FROM raw_artists
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1
)"""

CREDITS_BY_NAME = f"""credits AS (
  SELECT name, unnest({elements('artists')}) AS artist
  FROM current_tracks WHERE name IS NOT NULL
)"""

CREDITS_BY_ID = f"""credits AS (
  SELECT id AS track_id, unnest({elements('id_artists')}) AS artist_id
  FROM current_tracks
)"""

TITLE_PAIRS = """title_pairs AS (
  SELECT a.artist, b.artist AS artist2, count(*)::BIGINT AS num_collabs
  FROM credits a JOIN credits b ON a.name = b.name AND a.artist < b.artist
  GROUP BY 1, 2
)"""

TRACK_PAIRS = """track_pairs_by_id AS (
  SELECT a.artist_id AS artist, b.artist_id AS artist2, count(*)::BIGINT AS num_collabs
  FROM credits a JOIN credits b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
  GROUP BY 1, 2
)"""
