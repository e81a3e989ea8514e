"""List-valued text fields.

Raw exports write list fields as Python-style list text, ``['a', "O'Neil"]``;
bag-reading loaders want ``{(a),(b)}``. These expressions convert between the
two forms inside the JVM, so parsing runs in whole-stage code generation with
no Python on the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted element: ' or " quotes, a backslash escaping the next character.
# Possessive loops keep Java's matcher from recursing once per character.
ELEMENT_PATTERN = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""

# Well-formed list text: brackets around zero or more elements, each
# separated by a comma and optional spaces.
LIST_PATTERN = (
    r"(?s)\A\[(?:(?:" + ELEMENT_PATTERN + r")(?:, *(?:" + ELEMENT_PATTERN + r"))*+)?\]\z"
)

_UNESCAPE = r"(?s)\\(.)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_list_text(c) -> Column:
    """True when the text is a well-formed list, false when malformed, null for null."""
    return _col(c).rlike(LIST_PATTERN)


def parse_list_text(c) -> Column:
    """List text to ``array<string>``; ``[]`` is empty, null or malformed text is null.

    Elements keep their exact text after quotes are removed and backslash
    escapes resolved.
    """
    c = _col(c)
    elements = F.regexp_extract_all(c, F.lit("(?s)" + ELEMENT_PATTERN), 0)
    unquoted = F.transform(
        elements,
        lambda e: F.regexp_replace(e.substr(F.lit(2), F.length(e) - 2), _UNESCAPE, "$1"),
    )
    return F.when(is_list_text(c), unquoted)


def parse_list_text_legacy(c) -> Column:
    """Legacy comma tokenisation of list text, for comparing with exports made by it.

    Takes the text between the last ``]`` and the last ``[`` before it, splits
    it at every comma and strips quotes (') and spaces from both ends of each
    piece. Names holding commas split, double quotes stay, and ``[]`` gives a
    single empty string. Text without brackets is null.
    """
    c = _col(c)
    pattern = r"(?s)\[([^\[]*)\][^\]]*\z"
    inner = F.regexp_extract(c, pattern, 1)
    pieces = F.transform(F.split(inner, ",", -1), lambda x: F.btrim(x, F.lit("' ")))
    return F.when(c.rlike(pattern), pieces)


def list_elements(c) -> Column:
    """Parsed list, with null and malformed text giving an empty array.

    Exploding this gives one row per element and none for bad text.
    """
    return F.coalesce(parse_list_text(c), F.array().cast("array<string>"))


def render_bag(c) -> Column:
    """``array<string>`` to bag text: ``{(a),(b)}``; empty gives ``{()}``, null gives ``()``."""
    c = _col(c)
    return F.coalesce(
        F.concat(F.lit("{("), F.array_join(c, "),("), F.lit(")}")), F.lit("()")
    )


def parse_bag(c) -> Column:
    """Bag text to ``array<string>``.

    Text between a leading ``{(`` and a trailing ``)}`` is split at each
    ``),(`` and empty elements are dropped, so ``{()}`` is an empty array.
    Anything else is null.
    """
    c = _col(c)
    inner = F.regexp_extract(c, r"(?s)\A\{\((.*)\)\}\z", 1)
    parts = F.array_remove(F.split(inner, r"\),\(", -1), "")
    return F.when(c.rlike(r"(?s)\A\{\(.*\)\}\z"), parts)
