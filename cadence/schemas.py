"""Table schemas and fixed vocabularies of the music catalog."""

from pyspark.sql import types as T

# The seven audio features that define how a track sounds, in table order.
FEATURES = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# Pitch-class names of keys 0 to 11.
KEY_LABELS = ("C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B")

# Columns 1-20 of a track row, as both the raw table and the export files hold them.
TRACK_COLUMNS = (
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("popularity", T.IntegerType()),
    ("duration_ms", T.IntegerType()),
    ("explicit", T.IntegerType()),
    ("artists", T.StringType()),
    ("id_artists", T.StringType()),
    ("release_date", T.StringType()),
    ("danceability", T.DoubleType()),
    ("energy", T.DoubleType()),
    ("key", T.IntegerType()),
    ("loudness", T.DoubleType()),
    ("mode", T.IntegerType()),
    ("speechiness", T.DoubleType()),
    ("acousticness", T.DoubleType()),
    ("instrumentalness", T.DoubleType()),
    ("liveness", T.DoubleType()),
    ("valence", T.DoubleType()),
    ("tempo", T.DoubleType()),
    ("time_signature", T.IntegerType()),
)

ARTIST_COLUMNS = (
    ("id", T.StringType()),
    ("followers", T.DoubleType()),
    ("genres", T.StringType()),
    ("name", T.StringType()),
    ("popularity", T.IntegerType()),
)


def _struct(cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_TRACKS = _struct(
    TRACK_COLUMNS
    + (("exported_at", T.TimestampType()), ("ingested_at", T.TimestampType()))
)
RAW_ARTISTS = _struct(ARTIST_COLUMNS + (("exported_at", T.TimestampType()),))
EXPORT_LINES = _struct(
    (("file", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType()))
)
TRACK_PAIRS = _struct(
    (("id", T.StringType()),)
    + tuple((f, T.DoubleType()) for f in FEATURES)
    + (("id2", T.StringType()),)
    + tuple((f + "2", T.DoubleType()) for f in FEATURES)
)
ROLES = _struct(
    (
        ("star", T.StringType()),
        ("gender", T.StringType()),
        ("title", T.StringType()),
        ("year", T.IntegerType()),
        ("num", T.LongType()),
        ("type", T.StringType()),
    )
)
RATINGS = _struct(
    (
        ("title", T.StringType()),
        ("year", T.IntegerType()),
        ("num", T.LongType()),
        ("type", T.StringType()),
        ("votes", T.LongType()),
        ("score", T.DoubleType()),
    )
)

TABLES = {
    "raw_tracks": RAW_TRACKS,
    "raw_artists": RAW_ARTISTS,
    "export_lines": EXPORT_LINES,
    "track_pairs": TRACK_PAIRS,
    "roles": ROLES,
    "ratings": RATINGS,
}
