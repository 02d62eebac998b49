"""Quality rules: a learned decision list over text statistics.

Sequential covering grows one conjunction of thresholds after another on
labelled statistics, prunes it on rows it has not seen, and goes on with the
rows it leaves.  The list is applied as an ordered Spark conditional expression.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.common import free_name, stored

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_exclaims")
RATIOS = {
    "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"), "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"), "upper": ("n_upper", "word_chars"), "digits": ("n_digits", "word_chars"),
    "exclaims": ("n_exclaims", "n_words"),
}
FEATURES = ("n_words", *RATIOS)
MULTIPLIER = random.Random(5).getrandbits(63) | 1


def repeated_words(words: list[bytes], span: int = 5) -> int:
    """Words that lie in a window of ``span`` words which the text holds twice or more, the first one included."""
    if len(words) <= span:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - span + 1
    windows = np.zeros(n, np.uint64)
    for i in range(span):
        windows = windows * np.uint64(MULTIPLIER) + (hashes[i : i + n] ^ (hashes[i : i + n] >> np.uint64(29)))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    if len(times) == n:
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + span, -1)
    return int((change.cumsum() > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The statistics of a text, in the order of ``COUNTS``; all zero for null."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), len(data) - len(data.translate(None, UPPER)), len(data) - len(data.translate(None, DIGITS)), text.count("!"),
    )


def statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=list(COUNTS), dtype="int64")
            counts.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield counts

    columns = documents.select("doc_id", "text")
    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return columns.mapInPandas(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, {kinds}")


def feature(name: str, within: str = "") -> Column:
    """A count, or the ratio of two counts (0 where there is nothing to divide by).

    ``within`` is the prefix of the counts' columns, such as ``counts.`` for a struct of that name.
    """
    if name not in RATIOS:
        return F.col(within + name).cast("double")
    part, whole = (F.col(within + c) for c in RATIOS[name])
    return F.when(whole > 0, part / whole).otherwise(0.0)


def base_failed(within: str = "") -> Column:
    """Texts under 10 words, and those of which over a fifth of the words lies in repeated passages."""
    words = F.col(f"{within}n_words")
    return (words < 10) | (100 * F.col(f"{within}n_repeat_words") > 20 * words)


@dataclass(frozen=True)
class Condition:
    """``feature >= limit`` if ``above``, else ``feature < limit``."""

    feature: str
    above: bool
    limit: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.limit if self.above else values < self.limit

    def column(self, within: str = "") -> Column:
        value = feature(self.feature, within)
        return value >= self.limit if self.above else value < self.limit


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, bad: np.ndarray, longest: int) -> Rule:
    """Add the condition with the largest information gain until the rule covers bad rows only."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < longest and (~bad[inside]).any():
        p0, n0 = bad[inside].sum(), (~bad[inside]).sum()
        best, gain = None, 1e-9
        for name in FEATURES:
            values = rows[name].to_numpy()
            # Limits lie half-way between neighbouring values, so rows near a limit are not cut off by rounding.
            seen = np.unique(values[inside])
            limits = np.unique(np.quantile((seen[1:] + seen[:-1]) / 2, np.linspace(0, 1, 65), method="nearest")) if len(seen) > 1 else []
            for limit in limits:
                for above in (True, False):
                    hit = inside & ((values >= limit) == above)
                    p, n = bad[hit].sum(), (~bad[hit]).sum()
                    if p and (g := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = Condition(name, above, float(limit)), g
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(rows)
    return rule


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    hit = covered(rule, rows)
    return (bad[hit].sum() - (~bad[hit]).sum()) / max(1, hit.sum())


def learn(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.98, longest: int = 3, most: int = 12) -> list[Rule]:
    """Rules that reject rows, in order.  A rule stays if at least ``precision`` of what it rejects is bad."""
    rules: list[Rule] = []
    rows, bad = rows.reset_index(drop=True), np.asarray(bad, bool)
    while len(rules) < most and bad.sum() > 2:
        held = np.arange(len(rows)) % 3 == 0
        rule = _grow(rows[~held], bad[~held], longest)
        while len(rule) > 1 and _worth(rule[:-1], rows[held], bad[held]) >= _worth(rule, rows[held], bad[held]):
            rule = rule[:-1]
        hit = covered(rule, rows)
        if not rule or bad[hit].sum() < max(2, precision * hit.sum()):
            break
        rules.append(rule)
        rows, bad = rows[~hit].reset_index(drop=True), bad[~hit]
    return rules


def rejected(rules: list[Rule], within: str = "") -> Column:
    """The decision list as one conditional expression: the number of the first rule that fits, null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        every = rule[0].column(within)
        for condition in rule[1:]:
            every &= condition.column(within)
        verdict = F.when(every, number).otherwise(verdict)
    return verdict


def examples(labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """At most ``rows`` labels (``quality`` 0 or 1), chosen by a hash of their document's id."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    return usable.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)


def fit(counts: DataFrame, few: DataFrame) -> list[Rule]:
    """Learn the list from the counts of the documents in ``few``, a bounded table of labels.

    A repeated id gives one row for each of its labels, so no more rows are collected than ``few`` has.
    """
    labelled = counts.join(F.broadcast(few), "doc_id").select("doc_id", "quality", F.struct(*[feature(f).alias(f) for f in FEATURES]).alias("row"))
    found = labelled.groupBy("doc_id", "quality").agg(F.min("row").alias("row")).select("doc_id", "quality", "row.*").collect()
    if not found:
        return []
    table = pd.DataFrame(found, columns=["doc_id", "quality", *FEATURES]).sort_values(["doc_id", "quality"])
    return learn(table[list(FEATURES)], table["quality"].to_numpy() == 0)


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the text's ``COUNTS``, ``base_failed`` and ``kept`` for every document.

    The base rules reject texts under 10 words and those of which over a fifth of the words lies in repeated
    passages; the learned list judges the rest.  Without labels of both kinds nothing more is rejected.

    Null and empty texts have no words and fail.  Null ids and repeated rows are judged like any other; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    counts = stored(statistics(documents), "quality-statistics")
    rules = fit(counts, examples(labels))
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & rejected(rules).isNull())


def filtered(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")

    few = stored(examples(labels), "quality-labels")
    rules = fit(statistics(documents.join(F.broadcast(few), "doc_id", "left_semi")), few)
    found = free_name(documents, "_counts")
    judged = documents.withColumn(found, counts("text"))
    return judged.where(~base_failed(f"{found}.") & rejected(rules, f"{found}.").isNull()).drop(found)
