"""URL filter: host and path rules first, gradient-boosted trees for what no rule covers.

The trees read only lexical features of a URL and learn from labelled URLs;
the URLs that rules decide are such labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.common import stored


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, its subdomains and the paths under a prefix."""

    verdict: str
    prefix: str

    @property
    def host(self) -> str:
        return self.prefix.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.prefix.partition("/")[2]


RULES = (
    Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"), Rule("block", "com/de/"),
)
FEATURES = (
    "length", "host_length", "host_labels", "path_length", "depth", "digit_ratio", "host_digit_ratio", "dashes",
    "entropy", "parameters", "fragment", "secure", "suffix_blocked", "suffix_share",
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z lower-cased; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``prefix`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    shares = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
    return F.aggregate(shares, F.lit(0.0), lambda done, p: done - p * F.log2(p))


def _suffix(host: str) -> Column:
    return F.substring_index(F.col(host), ".", -1)


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the lexical features and the statistics of the host's suffix (0.5 and 0 for suffixes without labels).

    Rules give the labels, so ``suffixes`` has at most a row for each rule.  It is sent to all tasks, and no common
    suffix gathers in one.
    """
    url, digits = F.coalesce("url", F.lit("")), r"[0-9]"
    return (
        urls.withColumn("suffix", _suffix("host"))
        .join(F.broadcast(suffixes), "suffix", "left")
        .withColumns({
            "length": F.length(url), "host_length": F.length("host"), "host_labels": F.size(F.split("host", r"\.")),
            "path_length": F.length("path"), "depth": F.regexp_count("path", F.lit("/[^/]")),
            "digit_ratio": F.regexp_count(url, F.lit(digits)) / F.greatest(F.length(url), F.lit(1)),
            "host_digit_ratio": F.regexp_count("host", F.lit(digits)) / F.greatest(F.length("host"), F.lit(1)),
            "dashes": F.regexp_count("host", F.lit("-")), "entropy": _entropy(url),
            "parameters": F.regexp_count(url, F.lit("[?&][^&#]")), "fragment": url.contains("#").cast("int"),
            "secure": F.lower(url).startswith("https://").cast("int"),
            "suffix_blocked": F.coalesce("suffix_blocked", F.lit(0.5)), "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
        })
    )


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """For each host suffix the smoothed share of blocked URLs and its share of all labelled ones."""
    counts = labelled.groupBy(_suffix("host").alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return counts.select("suffix", ((F.col("blocked") + 1) / (F.col("n") + 2)).alias("suffix_blocked"), (F.col("n") / total).alias("suffix_share"))


def _vectors(urls: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls)


def train(labelled: DataFrame, suffixes: DataFrame) -> GBTClassificationModel | None:
    """Trees from URLs (``url``, ``host``, ``path``) with ``label`` 1 for blocked; None unless both labels occur."""
    if labelled.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=7)
    return trees.fit(_vectors(with_features(labelled, suffixes)).select("features", F.col("label").cast("double").alias("label")))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, training_rows: int = 20_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``risk`` (the trees' estimate) of every page.

    The suffix statistics cover all distinct URLs that rules decide; the trees learn from at most ``training_rows``
    of them, chosen by hash.  Without both kinds of labels there is nothing to learn and URLs without a rule are allowed.

    Null URLs and those without ``://`` have an empty host and path and are judged by the trees.  Repeated rows are
    kept; columns other than ``page_id`` and ``url`` are not read.
    """
    urls = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = urls.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = stored(
        urls.where("fit is not null").select("url", "host", "path", (F.col("fit.verdict") == "block").cast("int").alias("label")).distinct(),
        "url-labels",
    )
    suffixes = stored(suffix_statistics(labelled), "url-suffixes")
    model = train(stored(labelled.orderBy(F.xxhash64("url"), "url").limit(training_rows), "url-examples"), suffixes)
    if model is None:
        scored = urls.withColumn("risk", F.lit(0.0))
    else:
        scored = model.transform(_vectors(with_features(urls, suffixes))).withColumn("risk", vector_to_array("probability")[1])
    learned = F.when(F.col("risk") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("fit.prefix").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), "risk")
