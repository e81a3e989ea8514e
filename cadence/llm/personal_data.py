"""Personal data in texts: patterns propose spans, checks confirm them, and nearby words adjust the score.

Each kind has a pattern, a check of the whole match (digit counts, the Luhn or
mod-97 checksum, number ranges) and words that make it likelier or less likely
when they stand close by. A proposal whose check fails is dropped. The kinds of
``BASE`` are always reported, whatever stands around them; those of ``MORE``,
whose patterns are weaker, need a score of ``ENOUGH``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Score from which a proposal of a weaker kind counts.
ENOUGH = 0.6
#: Characters before and after a match in which context words count.
BEFORE, AFTER = 60, 30


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether a string of digits has a right check digit, as payment cards do."""
    doubled = (sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has right check digits."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _address(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _card(match: str) -> bool:
    number = digits(match)
    return 13 <= len(number) <= 19 and luhn(number)


def _account(match: str) -> bool:
    plain = match.replace(" ", "")
    return 15 <= len(plain) <= 34 and mod97(plain)


def _social(match: str) -> bool:
    """Areas 000, 666 and 900 up, group 00 and serial 0000 are never given out."""
    area, group, serial = match.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a pattern that is fast to search for and that every text with
    a match contains. ``prior`` is the score of a confirmed match on its own;
    a word of ``near`` close by adds 0.3, and one of ``unlike`` takes 0.3.
    """

    name: str
    pattern: str
    check: Callable[[str], bool] = lambda match: True
    hint: str = ""
    prior: float = 0.7
    near: str = ""
    unlike: str = "example|sample|dummy|placeholder"


# Patterns start where a run of their characters starts, or where the last
# match ended (\G), and never give characters back, so that a long run is read once.
BASE = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@", near="mail|e-mail|contact|write to|correo|courriel", prior=0.9,
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _address, r"[0-9]\.[0-9]",
        near="ip|host|server|address|client|login|dirección|adresse", unlike="version|release|section|chapter",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", _card, r"[0-9](?:[ -]?[0-9]){12}", near="card|visa|mastercard|credit|payment|tarjeta|carte|karte", prior=0.8),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15, r"\+[0-9]", near="phone|call|tel|mobile|fax|whatsapp|teléfono|téléphone|telefon", prior=0.8),
)
MORE = (
    # In one piece, or in groups of four; a group after the first two holds a digit, so that words which follow stay out.
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]*[0-9])[A-Z0-9]{4}){1,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        _account, r"[A-Z]{2}[0-9]{2}[ A-Z0-9]", near="iban|bank|account|transfer|cuenta|compte|konto", prior=0.9,
    ),
    Kind("social", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", _social, r"[0-9]-[0-9]{2}-[0-9]", near="ssn|social security|taxpayer|tax id", prior=0.4),
)
KINDS = BASE + MORE

_SPANS = "array<struct<kind:int,start:int,end:int,score:double>>"


class Finder:
    """Compiled kinds, ready to be used on texts."""

    def __init__(self, kinds: Sequence[Kind], always: int) -> None:
        def words(said: str):
            return regex.compile(rf"(?i)\b(?:{said})s?\b") if said else None

        self.kinds = [(k, i < always, regex.compile(k.hint), regex.compile(k.pattern), words(k.near), words(k.unlike)) for i, k in enumerate(kinds)]

    def spans(self, text: str) -> list[tuple[int, int, int, float]]:
        """(place of the kind, start, end, score) by kind and start; ends are exclusive."""
        found = []
        for i, (kind, always, hint, pattern, near, unlike) in enumerate(self.kinds):
            if not hint.search(text):
                continue
            for m in pattern.finditer(text):
                if not kind.check(m[0]):
                    continue
                around = f"{text[max(0, m.start() - BEFORE) : m.start()]} \n {text[m.end() : m.end() + AFTER]}"
                score = kind.prior + 0.3 * bool(near and near.search(around)) - 0.3 * bool(unlike and unlike.search(around))
                if always or score >= ENOUGH:
                    found.append((i, m.start(), m.end(), round(min(max(score, 0.0), 1.0), 2)))
        return found


def find(docs: DataFrame, kinds: Sequence[Kind] = KINDS, always: int = len(BASE)) -> DataFrame:
    """(doc_id, spans) of every row, from its whole text.

    A span is (kind's place in ``kinds``, start, end, score), counted in code
    points; spans come by kind, then start. Matches of one kind are leftmost
    and don't overlap, and one whose check fails is not tried again in part.
    The first ``always`` kinds are reported at any score. Null and empty texts
    have no spans, repeated rows give repeated results, and other columns are
    ignored.
    """

    def run(batches):
        finder = Finder(kinds, always)
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for b in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in finder.spans(t.as_py() or "")] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, kind)], names=["doc_id", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {key}, spans {_SPANS}")


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their spans, and all spans as kind:start:end."""
    found = find(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def count(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == place)).cast("long").alias(f"n_{BASE[place].name}")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return found.select("doc_id", *map(count, range(len(BASE))), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
