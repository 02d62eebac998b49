"""Merkle manifest of a dataset: a digest of every row, a tree for each source and a root over all of them.

A parent covers up to 16 children and keeps a copy of its hash state before each
child's slot.  A changed row is folded into a new root by resuming these states:
of every parent only the new child and its right siblings are hashed.

Trees of any size are built in tiers.  A task builds the three levels over a run
of 4,096 nodes, and the tops of these runs are the nodes of the next tier.  On
the way back each run gets the parents above it, so every row is folded where its
run is, and no task sees a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 16
HEX = 64
PATH = "array<struct<slot:int,children:string>>"
UPPER = "tree string, at long, path " + PATH + ", subroot string, root string"


class Parent:
    """The digests of a node's children, one after another, and the hash state before each child's slot."""

    __slots__ = ("children", "digest", "states")

    def __init__(self, children: bytes) -> None:
        state = sha256()
        self.children, self.states = children, []
        for at in range(0, len(children), HEX):
            self.states.append(state.copy())
            state.update(children[at : at + HEX])
        self.digest = state.hexdigest().encode()

    def resumed(self, slot: int, child: bytes) -> bytes:
        """The node's digest with another child in a slot."""
        state = self.states[slot].copy()
        state.update(child + self.children[(slot + 1) * HEX :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: slot * HEX] + self.children[(slot + 1) * HEX :]


def grow(nodes: bytes, count: int, levels: int) -> list[list[Parent]]:
    """Up to ``levels`` levels over a run of nodes, lowest first; ``count`` is the number of nodes in its whole tier."""
    grown: list[list[Parent]] = []
    while count > 1 and len(grown) < levels:
        grown.append([Parent(nodes[at : at + WIDTH * HEX]) for at in range(0, len(nodes), WIDTH * HEX)])
        nodes = b"".join(p.digest for p in grown[-1])
        count = -(-count // WIDTH)
    return grown


def way_up(grown: list[list[Parent]], at: int) -> Iterator[tuple[int, Parent]]:
    """The parents over a node, each with the slot that leads to it.  ``at`` is the node's place in its tier."""
    at %= WIDTH ** len(grown)
    for parents in grown:
        yield at % WIDTH, parents[at // WIDTH]
        at //= WIDTH


def leaf(columns: dict[str, Column]) -> Column:
    """Digest of a row: every field as its length in bytes, a colon and its value; ``-`` for null."""
    values = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree (``at``, from 0) and count them (``count``), without sorting a tree in one task."""
    sorted_parts = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(sorted_parts.withColumn("id", F.monotonically_increasing_id()), "merkle-order")
    rows = rows.withColumn("part", F.shiftright("id", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("count"))
    return rows.join(starts, ["tree", "part"]).withColumn("at", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _run(levels: int) -> Column:
    return F.expr(f"at div {WIDTH**levels}")


def _joined(frame: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, list[list[Parent]]]:
    frame = frame.sort_values("at", ignore_index=True)
    return frame, grow("".join(frame["node"]).encode(), int(frame["count"][0]), levels)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The next tier: one node for each run."""
    run = WIDTH**levels

    def top(frame: pd.DataFrame) -> pd.DataFrame:
        frame, grown = _joined(frame, levels)
        digest = grown[-1][0].digest.decode() if grown else frame["node"][0]
        return pd.DataFrame({"tree": frame["tree"][:1], "at": frame["at"][:1] // run, "count": -(-frame["count"][:1] // run), "node": digest})

    return nodes.select("tree", "at", "count", "node").groupBy("tree", _run(levels)).applyInPandas(top, "tree string, at long, count long, node string")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tiers from the given nodes up to one node for each tree."""
    tiers = [nodes]
    most = nodes.agg(F.max("count")).first()[0] or 0
    while most > 1:
        tiers.append(stored(_tops(tiers[-1], levels), "merkle-tier"))
        most = -(-most // WIDTH**levels)
    return tiers


def _down(nodes: DataFrame, upper: DataFrame, levels: int) -> DataFrame:
    """The way from every node of a tier to the root, given the ways of the runs' tops."""

    def extend(frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame, grown = _joined(frame, levels)
        rest = list(above["path"][0])
        ways = [[{"slot": slot, "children": p.children.decode()} for slot, p in way_up(grown, at)] + rest for at in frame["at"]]
        return pd.DataFrame({"tree": frame["tree"], "at": frame["at"], "path": ways, "subroot": above["subroot"][0], "root": above["root"][0]})

    return nodes.groupBy("tree", _run(levels)).cogroup(upper.groupBy("tree", "at")).applyInPandas(extend, UPPER)


def _fold(leaves: DataFrame, upper: DataFrame, levels: int) -> DataFrame:
    """Proof and folded root of every leaf."""

    def fold(frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame, grown = _joined(frame, levels)
        rest = [(step["slot"], Parent(step["children"].encode())) for step in above["path"][0]]
        proofs, roots = [], []
        for at, node in zip(frame["at"], frame["changed"], strict=True):
            proof, node = sha256(), node.encode()
            for slot, parent in [*way_up(grown, at), *rest]:
                proof.update(parent.siblings(slot))
                node = parent.resumed(slot, node)
            proofs.append(proof.hexdigest())
            roots.append(node.decode())
        return pd.DataFrame({
            "row": frame["row"], "leaf": frame["node"], "subroot": above["subroot"][0], "root": above["root"][0],
            "proof_sha256": proofs, "folded_root": roots,
        })

    row = leaves.schema["row"].dataType.simpleString()
    kinds = f"row {row}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return leaves.groupBy("tree", _run(levels)).cogroup(upper.groupBy("tree", "at")).applyInPandas(fold, kinds)


def manifest(documents: DataFrame, changes: dict[str, Column] | None = None, levels: int = 3) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` and ``folded_root`` of every document.

    The leaves of a source ascend by ``doc_id``, sources by their name (null first).  ``proof_sha256`` digests the
    siblings on the way to the root, lowest first.  ``folded_root`` is the root that the document leads to once the
    fields named in ``changes`` have other values; it equals ``root`` if the document is unchanged.

    Null fields, and null ids, are values like any other; null ids come first, and rows with the same id are ordered
    by their digests.  Repeated rows are leaves of their own.  Columns other than the five of ``FIELDS`` are not
    read, and an empty table has an empty manifest.  A task builds ``levels`` levels of the tree at once.
    """
    fields = {name: F.col(name) for name in FIELDS}
    # Sources sort like their names, and the null source before the empty one.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    digests = documents.select(
        tree.alias("tree"), F.struct("doc_id").alias("row"), leaf(fields).alias("node"), leaf(fields | (changes or {})).alias("changed"),
    )
    leaves = stored(numbered(stored(digests, "merkle-leaves"), "row", "node", "changed"), "merkle-numbered")
    sources = _tiers(leaves, levels)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    roots = _tiers(stored(numbered(subroots, "source"), "merkle-sources"), levels)
    ways = roots[-1].select("tree", "at", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for tier in reversed(roots[:-1]):
        ways = stored(_down(tier, ways, levels), "merkle-ways")
    ways = roots[0].join(ways.drop("tree", "subroot"), "at").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("node").alias("subroot"), "root")
    for tier in reversed(sources[1:-1]):
        ways = stored(_down(tier, ways, levels), "merkle-ways")
    return _fold(leaves, ways, levels).select("row.*", "leaf", "subroot", "root", "proof_sha256", "folded_root")
