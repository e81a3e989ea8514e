"""Secret scans over versioned files, with a ledger of what was scanned already.

Every version of a file is addressed by the SHA-256 of its content (a blob).
The ledger holds, for each blob, the rules it was scanned under and what they
found. A scan reads only blobs and rule versions that the ledger lacks, and
findings reach every path and version through the blob they share. All of it
is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import run_dir


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    ``group`` names the part whose length counts and must have ``least``
    characters. ``hint`` is text that every match contains, so other blobs
    need no matching. A changed pattern needs a new ``version``.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    hint: str = ""
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


#: Assigned values, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: Credentials that carry a recognisable prefix.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30, hint="eyJ"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40, hint="gh"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15, hint="xox"),
)
RULES = BASE_RULES + MORE_RULES

_MATCHES = "array<struct<rule:string,place:int,gap:int,size:int,counts:int>>"
_LEDGER = f"blob string, rules array<string>, matches {_MATCHES}"


def blob_id(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _matches(text: Column, rule: Rule) -> Column:
    """(rule, place, gap before the match, its length, length of the part that counts) of each match."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, 0)
    part = F.regexp_extract_all(text, pattern, rule.group) if rule.group else whole
    # The text between matches, zipped with them, so that each pattern runs once per text and use.
    zipped = F.arrays_zip(whole.alias("m"), part.alias("p"), F.split(text, rule.pattern, -1).alias("g"))
    found = F.transform(
        zipped,
        lambda z, i: F.struct(
            F.lit(rule.key).alias("rule"), i.alias("place"), F.length(z["g"]).alias("gap"),
            F.length(z["m"]).alias("size"), F.length(z["p"]).alias("counts"),
        ),
    )
    some = F.filter(found, lambda x: x["size"].isNotNull())
    # Most texts have no match: they are passed once, or only searched for the hint.
    maybe = F.contains(text, F.lit(rule.hint)) if rule.hint else F.rlike(text, pattern)
    return F.when(maybe, some)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, rules, matches): one row per blob and scan; empty before the first scan."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _LEDGER)
    return spark.read.schema(_LEDGER).parquet(ledger)


def scan(files: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scans what the ledger lacks of ``files`` and adds it to the ledger.

    ``files`` has ``text`` and a row per path and version; other columns are
    ignored and a null text is an empty blob. Equal texts are one blob and
    are scanned once. An interrupted scan leaves no rows, so it can be
    repeated as it is.
    """
    seen = read_ledger(files.sparkSession, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    blobs = files.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = blobs.select(blob_id(F.col("text")).alias("blob"), "text").dropDuplicates(["blob"]).join(seen, "blob", "left")
    wanted = F.array(*(F.lit(r.key) for r in rules))
    todo = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = blobs.select("blob", "text", todo.alias("rules")).where(F.size("rules") > 0)
    none = F.array().cast(_MATCHES)
    each = (F.coalesce(F.when(F.array_contains("rules", r.key), _matches(F.col("text"), r)), none) for r in rules)
    unseen.select("blob", "rules", F.flatten(F.array(*each)).alias("matches")).write.mode("append").parquet(ledger)


def blob_findings(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(blob, findings) of the blobs with secrets: sorted structs (start, place of the rule, end).

    Offsets count code points and the end is exclusive. The matches of a rule
    are leftmost and don't overlap; one whose counted part is too short is
    passed over. Rules follow their order in ``rules``. Scans that ran at the
    same time may have entered a blob twice; it counts once.
    """
    matches = ledger.where(F.size("matches") > 0).select("blob", F.explode("matches").alias("m")).select("blob", "m.*")
    matches = matches.dropDuplicates(["blob", "rule", "place"])
    order = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    known = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)))
    least = F.create_map(*(F.lit(x) for r in rules for x in (r.key, r.least)))
    ends = matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(order).cast("int"))
    kept = ends.where(F.col("counts") >= F.try_element_at(least, "rule"))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), F.try_element_at(known, "rule").alias("rule"), "end")
    return kept.groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("findings"))


def findings(files: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of ``files`` with ``blob`` and its ``findings``, an empty array where there are none.

    Files with secrets share the findings of their blob, whatever their path
    or version. Columns of ``files`` that have these two names are replaced.
    """
    found = blob_findings(read_ledger(files.sparkSession, ledger), rules)
    empty = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    rows = files.drop("findings").withColumn("blob", blob_id(F.col("text")))
    return rows.join(found, "blob", "left").withColumn("findings", F.coalesce("findings", empty))


def _joined(spans: Column, rules: Sequence[Rule]) -> Column:
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans.

    Spans are written kind:start:end. Without ``ledger`` a new one is begun.
    """
    ledger = ledger or run_dir(spark, "secret_ledger")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    scan(docs, ledger)
    spans, n = F.col("findings"), len(BASE_RULES)

    def count(place: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rule"] == place)).cast("long").alias(f"n_{BASE_RULES[place].kind}")

    base = F.filter(spans, lambda s: s["rule"] < n)
    return findings(docs, ledger).select(
        "doc_id", *map(count, range(n)), F.sha2(_joined(base, RULES), 256).alias("base_sha256"), _joined(spans, RULES).alias("spans")
    )
