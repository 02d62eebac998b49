"""Secret scans with an incremental blob ledger.

Every version of every path is addressed by the SHA-256 of its text.  The
ledger records which blobs were scanned under which version of the rules, so a
scan reads only unseen pairs, each text once however many paths hold it, and
findings are joined back to all paths.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.common import free_name, stored
from pricepulse.runtime import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: every match of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# In order of rank: spans with the same start are listed in this order.  A run of one character class is matched
# whole or not at all, so its least length can stand in the pattern.
BASE_RULES = (Rule("assign", ASSIGN, 2, 12), Rule("access", "AKIA[A-Z0-9]{14,}"), Rule("hex", "[0-9a-f]{16,}"))
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A name for a set of rules that changes with any of them."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _lengths(text: Column, rule: Rule, rank: int) -> Column:
    """For each match of a rule, the lengths of what lies before it, of the match and of its group, in code points."""

    def sizes(parts: Column) -> Column:
        return F.transform(parts, F.length)

    found, kept = (sizes(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))) for group in (0, rule.group))
    parts = F.arrays_zip(sizes(F.split(text, rule.pattern, -1)).alias("gap"), found.alias("match"), kept.alias("group"))
    ranked = F.transform(parts, lambda p: F.struct(F.lit(rank).alias("rank"), p["gap"].alias("gap"), p["match"].alias("match"), p["group"].alias("group")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), ranked).otherwise(F.array().cast("array<struct<rank:int,gap:int,match:int,group:int>>"))


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` for blobs with a ``text``: all spans by start and then rank; leftmost and non-overlapping in each kind.

    Positions are running sums over the matches of a text, so the work grows with its length, however many it has.
    """
    lengths = blobs.select("blob", F.concat(*[_lengths(F.col("text"), rule, rank) for rank, rule in enumerate(rules)]).alias("parts"))
    parts = lengths.select("blob", F.posexplode_outer("parts").alias("place", "part")).select("blob", "place", "part.*")
    before = Window.partitionBy("blob", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("match", F.lit(0))).over(before).cast("int")
    kind, least = (F.element_at(F.array(*[F.lit(getattr(rule, name)) for rule in rules]), F.col("rank") + 1) for name in ("kind", "least"))
    span = F.struct((F.col("end") - F.col("match")).alias("start"), "rank", "end", kind.alias("kind"))
    spans = F.collect_list(F.when(F.col("group") >= least, span))
    return parts.withColumn("end", end).groupBy("blob").agg(F.array_sort(spans).cast(SPANS).alias("spans"))


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _ledger(versions: DataFrame, path: str) -> DataFrame:
    spark = versions.sparkSession
    schema = f"blob binary, spans {SPANS}, rules string"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _findings(versions: DataFrame, text: str, ledger: str | None, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan the blobs that the ledger has not seen under these rules; all blobs with findings."""
    ledger = ledger or scratch_path(versions.sparkSession, "secret-ledger")
    version = rule_version(rules)
    seen = _ledger(versions, ledger).where(F.col("rules") == version).select("blob")
    blobs = versions.select(_blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Copies go first, as tasks drop their own before the texts are shuffled.
    unseen = blobs.dropDuplicates(["blob"]).join(seen, "blob", "left_anti")
    found = find_spans(unseen, rules).withColumn("rules", F.lit(version))
    found.write.mode("append").parquet(ledger)
    # A blob that two scans recorded at the same time is in the ledger twice, with the same findings.  Written apart,
    # they can be joined to any number of paths: Spark splits the partition of a text that very many paths hold.
    known = _ledger(versions, ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
    return stored(known.dropDuplicates(["blob"]), "secret-findings")


def scan(versions: DataFrame, path: str = "path", text: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every version: its path (under the given column name) and ``spans``, an array that may be empty.

    ``versions`` has a row for each version of each path.  ``ledger`` is the folder of the ledger, made by the first
    scan; without one the scan starts a ledger of its own in the shared checkpoint folder.  A scan that is repeated
    finds its blobs in the ledger and only joins.

    A null text is an empty one.  Null paths and repeated rows are kept; other columns are not read.
    """
    found = _findings(versions, text, ledger, rules)
    return (
        versions.select(F.col(path), _blob(text).alias("blob")).join(found, "blob", "left")
        .select(path, F.coalesce("spans", F.lit([]).cast(SPANS)).alias("spans"))
    )


def of_kinds(spans: str, *kinds: str) -> Column:
    """The spans of some kinds only."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_overlaps(found: DataFrame) -> DataFrame:
    """``blob`` and ``cuts``: its spans by start, those that overlap as one."""
    order = Window.partitionBy("blob").orderBy("start", "rank")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("blob", F.explode("spans").alias("span")).select("blob", "span.*")
    apart = spans.withColumn("apart", F.when(F.col("start") < reach, 0).otherwise(1))
    numbered = apart.withColumn("cut", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = numbered.groupBy("blob", "cut").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return cuts.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))


def redact(text: Column, cuts: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of every cut; cuts are in order and don't overlap."""

    def joined(given: Column) -> Column:
        def between(i: Column) -> Column:
            begin = F.coalesce(F.get(given["cuts"], i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(given["cuts"], i)["start"], F.size(given["letters"]))
            return F.array_join(F.slice(given["letters"], begin + 1, end - begin), "")

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(given["cuts"])), between), mark)

    # A text is taken apart once, as the value of a lambda; cutting pieces from a string would count its letters anew each time.
    given = F.array(F.struct(F.split(text, "").alias("letters"), cuts.alias("cuts")))
    return F.when(F.size(cuts) > 0, F.transform(given, joined)[0]).otherwise(text)


def redacted(documents: DataFrame, text: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, all columns and rows kept, with every secret in the text replaced by a mark."""
    name = free_name(documents, "_found")
    cuts = stored(without_overlaps(_findings(documents, text, ledger, rules)), "secret-cuts")
    found = cuts.select(F.struct("blob", "cuts").alias(name))
    # Most texts hold no secret.  They stay where they are: a join may have to shuffle its rows with their whole texts.
    suspect = F.coalesce(reduce(or_, [F.regexp_like(text, F.lit(rule.pattern)) for rule in rules]), F.lit(False))
    clean = F.when(F.col(name).isNull(), F.col(text)).otherwise(redact(F.col(text), F.col(f"{name}.cuts")))
    joined = documents.where(suspect).join(found, _blob(text) == F.col(f"{name}.blob"), "left")
    return documents.where(~suspect).unionByName(joined.withColumn(text, clean).drop(name))
