"""Interaction audit of text filters: what every order of the filters would keep, remove and lose.

Four filters look at one text.  The fifth, exact copies, needs all texts: they are
dealt to tasks by ranges of text, cut at prefixes just long enough to tell the
neighbours in a sample apart, and each task inserts its whole texts into a
compressed trie that holds the least id at every terminal.  Each document then has
a mask of the filters it fails, and the counts of the masks give every order's steps.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.common import stored

# A: short; B: few distinct words; C: many capitals; D: markup characters; E: copy of a text with a smaller id.
FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
CAPITALS, MARKUP = bytes(range(65, 91)), b"#$%&*|"


def own_failures(text: str) -> int:
    """Mask of the filters that a text fails by itself."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 3 * len(text),
        "D": len(data) != len(data.translate(None, MARKUP)),
    }
    return sum(BIT[name] for name, fails in failed.items() if fails)


def shared(label: str, text: str, at: int = 0) -> int:
    """Length of the longest common prefix of ``label`` and what follows ``at`` in ``text``."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A node of the trie: its edges by first character, and the least id of the text that ends here."""

    __slots__ = ("edges", "least")

    def __init__(self) -> None:
        self.edges: dict[str, tuple[str, Node]] = {}
        self.least = None


class RadixTrie:
    """Whole texts on compressed edges."""

    def __init__(self) -> None:
        self.root = Node()

    def add(self, text: str, number) -> Node:
        """Insert a text with an id and return its terminal, which holds the least id of all its copies."""
        node, at = self.root, 0
        while at < len(text):
            if text[at] not in node.edges:
                node.edges[text[at]] = (text[at:], leaf := Node())
                node = leaf
                break
            label, child = node.edges[text[at]]
            n = shared(label, text, at)
            if n < len(label):
                fork = Node()
                fork.edges[label[n]] = (label[n:], child)
                node.edges[text[at]] = (label[:n], fork)
                child = fork
            node, at = child, at + n
        if node.least is None or number < node.least:
            node.least = number
        return node


def cuts(documents: DataFrame, ranges: int, each: int = 20) -> list[str]:
    """Prefixes at which the texts are cut into about ``ranges`` ranges of similar size.

    They come from a sample of about ``each`` texts for each range, so their number is bounded; they decide only
    where a text is compared, never the result.  A prefix is as long as it takes to tell two neighbours apart.
    """
    share = min(1.0, ranges * each / max(1, documents.count()))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = "", 0
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                seen += 1
                if seen % each == 0:
                    found.append(text[: shared(last, text) + 1])
                last = text
            yield pa.RecordBatch.from_pydict({"cut": pa.array(found, pa.string())})

    few = documents.select("text").where("text > ''").sample(share, seed=7).distinct()
    return sorted(r.cut for r in few.coalesce(1).sortWithinPartitions("text").mapInArrow(pick, "cut string").collect())


def failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the mask of failed filters (``failed``); ``rows`` says how many equal rows a row stands for.

    A null text is an empty one.  A null id is not smaller than any other, so such a row neither is a copy nor makes
    others copies.  Rows with the same id and text are not copies of each other.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = cuts(documents, ranges)
    source = documents.select("doc_id", "lang", "text").to(documents.select("doc_id", "lang", "text").schema)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {id_type}, lang string, failed int, rows long"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies within a batch are decided here; of each text, only the least id goes on to the tries."""
        for batch in batches:
            ids, langs = batch["doc_id"].to_pylist(), batch["lang"].to_pylist()
            texts = [t or "" for t in batch["text"].to_pylist()]
            least: dict[str, object] = {}
            for number, text in zip(ids, texts, strict=True):
                if number is not None and (text not in least or number < least[text]):
                    least[text] = number
            own = {text: own_failures(text) for text in set(texts)}
            rows = Counter()
            for number, lang, text in zip(ids, langs, texts, strict=True):
                if number is not None and number == least[text]:
                    rows[number, lang, own[text], text] += 1
                else:
                    rows[number, lang, own[text] | (BIT["E"] if number is not None else 0), None] += 1
            at = [i if text is None else bisect_right(limits, text) for i, (*_, text) in enumerate(rows)]
            columns = [*zip(*rows, strict=True)] or [()] * 4
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], batch["doc_id"].type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int32()),
                pa.array(rows.values(), pa.int64()), pa.array(columns[3], pa.string()), pa.array(at, pa.int32()),
            ], ["doc_id", "lang", "failed", "rows", "text", "range"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Insert all texts, then flag those whose terminal holds a smaller id."""
        trie, waiting = RadixTrie(), []
        for batch in batches:
            pairs = zip(batch["text"].to_pylist(), batch["doc_id"].to_pylist(), strict=True)
            waiting.append((batch.select(["doc_id", "lang", "failed", "rows"]), [None if t is None else trie.add(t, n) for t, n in pairs]))
        for batch, ends in waiting:
            masks = zip(batch["failed"].to_pylist(), batch["doc_id"].to_pylist(), ends, strict=True)
            failed = [mask | (BIT["E"] if end is not None and end.least < number else 0) for mask, number, end in masks]
            yield batch.set_column(2, "failed", pa.array(failed, pa.int32()))

    judged = source.mapInArrow(judge, f"{kinds}, text string, range int")
    return judged.repartitionById(len(limits) + 1, "range").mapInArrow(compare, kinds)


def orders() -> list[tuple[str, int, int, int]]:
    """Every order of the filters, step by step: the order, the step, its filter's bit and the mask of those before it."""
    return [
        (order := "".join(p), step, BIT[order[step - 1]], sum(BIT[f] for f in order[: step - 1]))
        for p in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)
    ]


def steps(masks: DataFrame) -> DataFrame:
    """Counts of every step of every order from ``part``, ``failed`` and the counts ``rows``, ``good`` and ``toxic``."""
    spark, n = masks.sparkSession, len(FILTERS)
    # What a step does depends on its filter and on the set of filters before it; so many orders share such a pair.
    pairs = [
        (bit, sum(before), factorial(len(before)) * factorial(n - 1 - len(before)))
        for bit in BIT.values() for k in range(n) for before in combinations([b for b in BIT.values() if b != bit], k)
    ]
    pair = F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(e).alias("earlier"), F.lit(w).alias("weight")) for b, e, w in pairs]))
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(of: str, when) -> F.Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0))

    counted = masks.select("*", pair.alias("pair")).select("*", "pair.*").groupBy("part", "bit", "earlier", "weight").agg(
        total("rows", ~fails & ~gone).alias("kept"), total("rows", fails & ~gone).alias("removed"), total("rows", fails & gone).alias("redundant"),
        total("rows", F.col("failed") == F.col("bit")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
    ).withColumn("shapley", F.sum(F.col("removed") * F.col("weight")).over(Window.partitionBy("part", "bit")))
    named = spark.createDataFrame(orders(), "filter_order string, step int, bit int, earlier int")
    return counted.join(named, ["bit", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each language (null: empty), order of the five filters and step.

    ``kept`` and ``removed`` count documents after and in the step, ``redundant`` those that fail its filter but went
    earlier, ``unique_fails`` those that fail this filter only.  ``good_lost`` and ``toxic_lost`` count what the step
    removes of the documents labelled so, and ``shapley`` sums what the filter removes over all orders.

    Repeated rows count each; a document with several labels has each of them; an empty table gives no rows.
    Columns other than ``doc_id``, ``lang`` and ``text`` are not read.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failures(documents).join(marks, "doc_id", "left")
    masks = marked.groupBy(F.coalesce("lang", F.lit("")).alias("part"), "failed").agg(
        F.sum("rows").alias("rows"), *[F.coalesce(F.sum(F.col(c) * F.col("rows")), F.lit(0)).alias(c) for c in ("good", "toxic")])
    return steps(stored(masks, "filter-masks"))
