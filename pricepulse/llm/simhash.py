"""SimHash near-duplicate groups, with BK-trees over shards of the fingerprints.

Two fingerprints within ``radius`` bits agree on at least two of ``radius + 2``
bit blocks.  Fingerprints that share a pair of blocks form a shard, so every
link lies inside some shard and no shard needs to see the others.  A shard's
BK-tree keys the children of a node by their Hamming distance to it, and a
search follows only the edges within the radius.  Shards over ``SHARD_LIMIT``
(many near copies of one text) are linked through shared neighbours instead,
which needs no tree and no task that holds the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.common import free_name, stored

BITS = 64
SEED = 42
SHARD_LIMIT = 4_096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space and A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)
    # In blocks, as the bits take eight times the room of the hashes.
    counts = sum(
        np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, len(hashes), 65_536)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    columns = documents.select("doc_id", "text")
    return columns.mapInPandas(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class BKTree:
    """Integers by Hamming distance: each child of a node lies at its own distance from it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value, {}
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = value, {}
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most ``radius`` bits away."""
        found, open_ = [], [self.root] if self.root else []
        while open_:
            node, children = open_.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    open_.append(children[edge])
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the values of one shard into their groups, at most one for each value."""
    tree, group, links = BKTree(), {}, []

    def top(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    for value in values:
        group[value] = value
        for near in tree.within(value, radius):
            a, b = top(value), top(near)
            if a != b:
                group[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def _shards(distinct: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for each pair of bit blocks, keyed by the pair and its bits."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in pairs]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    return distinct.select("fingerprint", F.explode(keys).alias("key")).select("key.pair", "key.bits", "fingerprint")


def _tree_links(members: DataFrame, radius: int) -> DataFrame:
    """Links found by one BK-tree for each shard; a task holds one shard at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, values = None, []
        for batch in batches:
            links = []
            for pair, bits, value in zip(batch["pair"].tolist(), batch["bits"].tolist(), batch["fingerprint"].tolist(), strict=True):
                if (pair, bits) != key:
                    links += shard_links(values, radius)
                    key, values = (pair, bits), []
                values.append(value % (1 << BITS))
            yield _as_links(links)
        yield _as_links(shard_links(values, radius))

    return members.repartition("pair", "bits").sortWithinPartitions("pair", "bits", "fingerprint").mapInPandas(run, "a long, b long")


def _as_links(links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def _neighbour_links(values: DataFrame, radius: int) -> DataFrame:
    """Links of large shards: two fingerprints are near if changing at most half the radius in each makes them meet.

    At most ``1 + 64 + ...`` fingerprints can meet in one place, so no group grows with the shard.
    """
    flips = [sum(1 << i for i in bits) for n in range((radius + 1) // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in flips]
    met = (
        values.select("fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting"))
        .agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    )
    pairs = met.select(F.explode("near").alias("a"), "near").select("a", F.explode("near").alias("b"))
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).distinct()


def links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that join all within ``radius`` bits into their groups."""
    members = _shards(distinct, radius)
    sizes = members.groupBy("pair", "bits").count().where("count > 1")
    near = stored(members.join(sizes, ["pair", "bits"]), "simhash-shards")
    small = near.where(F.col("count") <= SHARD_LIMIT).select("pair", "bits", "fingerprint")
    large = near.where(F.col("count") > SHARD_LIMIT).select("fingerprint").distinct()
    return _tree_links(small, radius).unionByName(_neighbour_links(large, radius))


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an edge list (``a``, ``b``): ``node`` and ``component``.

    Each round links every node to the smallest of its neighbourhood, first among the larger ones, then among the
    smaller, until all edges point at the smallest node of their group.
    """
    ordered = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges, before = stored(edges.where("a <> b").select(*ordered).distinct(), "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "components")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the document's group.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and groups are what links reach.
    Texts without words (null and empty ones too) have fingerprint 0 and link like any other.  Null ids belong to
    their group but never name it unless it has no other; repeated rows are kept; columns other than ``doc_id`` and
    ``text`` are not read.
    """
    signed = stored(fingerprints(documents, shingle), "simhash")
    return _with_lowest(signed, "doc_id", radius).select("doc_id", "fingerprint", F.col("lowest").alias("component_id"))


def _with_lowest(signed: DataFrame, key: str, radius: int) -> DataFrame:
    """Add ``lowest``, the smallest ``key`` in the group of each row's ``fingerprint``."""
    distinct = stored(signed.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash-distinct")
    groups = components(links(distinct.select("fingerprint"), radius))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("group").agg(F.min("first").alias("lowest"))
    return signed.join(named.join(lowest, "group").select("fingerprint", "lowest"), "fingerprint")


def without_copies(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id, with all its columns.

    Rows are told apart by a number of their own, so an id may be missing or occur with several texts.  A row without
    an id stays only if its group has no other.
    """

    @F.pandas_udf("long")
    def signature(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    row, found, copy = (free_name(documents, name) for name in ("_row", "_fingerprint", "_copy"))
    numbered = stored(documents.withColumns({row: F.monotonically_increasing_id(), found: signature("text")}), "simhash-rows")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(row).alias("row"))
    signed = numbered.select(key.alias("key"), F.col(found).alias("fingerprint"))
    copies = _with_lowest(signed, "key", radius).where("key.row <> lowest.row").select(F.col("key.row").alias(copy))
    return numbered.join(copies, F.col(row) == F.col(copy), "left_anti").drop(row, found)


def as_hex(column: str) -> Column:
    """A 64-bit value as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")
