"""Language-model scores: an interpolated modified Kneser-Ney model of word n-grams.

N-grams are counted in Spark: tasks count those of their texts in blocks, and each
block is dealt out by a hash of the context, so one task merges all counts of a
context and derives from them what the next lower order needs.  Every task writes
its part of the model as sorted arrays of hashes into a shared folder.  Workers map
these files into memory and read only the pages that their texts touch, so a model
may be larger than any worker's memory.

A word is known by 48 bits of its XXH64, an n-gram by 64 bits that mix its words.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.runtime import scratch_path

BITS = 48
MASK = np.uint64((1 << BITS) - 1)
# No word holds a space, so these marks differ from every word.
START, END = (xxhash.xxh64_intdigest(mark) & int(MASK) for mark in (b"text start", b"text end"))
# Tokens that a task counts before it passes their n-grams on, and tokens whose words it holds at a time.
BLOCK, SLICE = 2_000_000, 500_000
# Characters of text for each shard of a model.  Shards send each other blocks, so small models should have few.
SHARD_TEXT = 16_000_000
# Counts of counts, as sums over all tasks: grams seen once, twice, three times, four times, three times or more; the
# sum of their counts; their number; and how often their last words occur in the texts.
SUMS = ("n1", "n2", "n3", "n4", "more", "total", "kinds", "tokens")
BLOCKS = "shard int, grams binary, times binary, raw binary, level int, context long, " + ", ".join(f"{c} long" for c in SUMS)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64 bits that depend on both numbers and on their order."""
    x = (a + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def grams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram that ends at each token, and the number of tokens of each text.

    An n-gram is its last word, then hashes of the one, two and more words before it.  The end of a text counts as a
    token, and starts stand before its first word.
    """
    words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    pad, size = order - 1, int(lengths.sum()) + (order - 1) * len(words)
    tokens = np.full(size, START, np.uint64)
    real = np.zeros(size, bool)
    at = 0
    for found in words:
        at += pad
        tokens[at : at + len(found)] = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)) & MASK
        tokens[at + len(found)] = END
        real[at : at + len(found) + 1] = True
        at += len(found) + 1
    columns, before = [tokens], tokens
    for k in range(1, order):
        last = np.concatenate([tokens[:1], tokens[:-1]])
        before = last if k == 1 else mixed(np.concatenate([before[:1], before[:-1]]), last) & MASK
        columns.append(before)
    return [c[real] for c in columns], lengths


def _slices(batch: pd.DataFrame, tokens: int) -> Iterator[pd.DataFrame]:
    """Runs of rows with about ``tokens`` tokens, and at least one text."""
    size = batch["text"].str.len().fillna(0).cumsum() // (6 * tokens)
    for _, rows in batch.groupby(size.to_numpy(), sort=True):
        yield rows


def _packed(columns: list[np.ndarray]) -> bytes:
    return b"".join(c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : BITS // 8].tobytes() for c in columns)


def _unpacked(data: bytes, width: int) -> list[np.ndarray]:
    rows = np.frombuffer(data, np.uint8).reshape(-1, BITS // 8)
    wide = np.zeros((len(rows), 8), np.uint8)
    wide[:, : BITS // 8] = rows
    return list(wide.view("<u8").reshape(width, -1))


def merged(columns: list[np.ndarray], *counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sorted keys of the distinct n-grams, the n-grams themselves, and sums of their counts."""
    key = columns[0] if len(columns) == 1 else mixed(columns[-1], columns[0])
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], [c[order[first]] for c in columns], [np.add.reduceat(c[order], first) if len(first) else c for c in counts]


def _tally(times: np.ndarray) -> dict[str, int]:
    return {**{f"n{i}": int((times == i).sum()) for i in range(1, 5)}, "more": int((times > 2).sum()), "total": int(times.sum()), "kinds": len(times)}


@dataclass(frozen=True)
class Layout:
    """Where the parts of a model are.  Contexts in ``spread`` are so frequent that their n-grams go to all shards."""

    folder: str
    order: int
    shards: int
    spread: tuple[int, ...] = ()

    def shard(self, columns: list[np.ndarray]) -> np.ndarray:
        at = columns[-1] % np.uint64(self.shards)
        if len(columns) > 1 and self.spread:
            everywhere = np.isin(columns[-1], np.array(self.spread, np.uint64))
            at[everywhere] = mixed(columns[-1][everywhere], columns[0][everywhere]) % np.uint64(self.shards)
        return at.astype(np.int32)

    def save(self, name: str, level: int, shard: int, values: np.ndarray) -> None:
        """Write an array under a name of its own and then put it in place, so a repeated task does no harm."""
        path = os.path.join(self.folder, f"{name}-{level}-{shard}.npy")
        with open(f"{path}.{uuid.uuid4().hex}", "xb") as file:
            np.save(file, values)
        os.replace(file.name, path)

    def load(self, name: str, level: int, shard: int) -> np.ndarray:
        return _mapped(os.path.join(self.folder, f"{name}-{level}-{shard}.npy"))


@lru_cache(maxsize=4_096)
def _mapped(path: str) -> np.ndarray:
    if not os.path.exists(path):  # a shard without n-grams
        return np.zeros(0, np.uint64)
    return np.asarray(np.load(path, mmap_mode="r"))


def _blocks(layout: Layout, columns: list[np.ndarray], times: np.ndarray, raw: np.ndarray) -> pd.DataFrame:
    """One row for each shard.  Equal contexts stand together, which lets Spark's compression shrink them."""
    shard = layout.shard(columns)
    order = np.lexsort((columns[-1], shard))
    ends = np.searchsorted(shard[order], np.arange(layout.shards + 1))
    rows = [(s, order[a:b]) for s, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
    made = {
        "shard": [s for s, _ in rows], "grams": [_packed([c[at] for c in columns]) for _, at in rows],
        "times": [times[at].astype("<i8").tobytes() for _, at in rows], "raw": [raw[at].astype("<i8").tobytes() for _, at in rows],
    }
    return _complete(pd.DataFrame(made))


def _complete(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.reindex(columns=["shard", "grams", "times", "raw", "level", "context", *SUMS])
    return rows.astype({c: "Int64" for c in ("level", "context", *SUMS)})


def _counted(waiting: list[list[np.ndarray]], layout: Layout) -> Iterator[pd.DataFrame]:
    """The distinct n-grams and their counts, one shard after the other; empties ``waiting``.

    Only the n-grams as they stand in the texts are held for all shards at once.
    """
    columns = [np.concatenate(c) for c in zip(*waiting, strict=True)]
    waiting.clear()
    shard = layout.shard(columns)
    order = np.argsort(shard, kind="stable")
    for at in np.split(order, np.searchsorted(shard, np.arange(1, layout.shards), sorter=order)):
        if len(at):
            _, found, (times,) = merged([c[at] for c in columns], np.ones(len(at), np.int64))
            yield _blocks(layout, found, times, times)


def _count(texts: DataFrame, layout: Layout) -> DataFrame:
    """Counts of the n-grams of highest order, in blocks of texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for rows in (r for batch in batches for r in _slices(batch, SLICE)):
            waiting.append(grams(list(rows["text"]), layout.order)[0])
            size += len(waiting[-1][0])
            if size >= BLOCK:
                yield from _counted(waiting, layout)
                size = 0
        if waiting:
            yield from _counted(waiting, layout)

    return texts.mapInPandas(run, BLOCKS)


def _merge(blocks: DataFrame, layout: Layout, level: int) -> DataFrame:
    """Merge the blocks of each shard, write its part of a level and return the blocks of the next lower level.

    Rows without n-grams carry sums of higher levels and pass through.
    """

    def contexts(shard: int, columns: list[np.ndarray], times: np.ndarray) -> list[dict]:
        """Write what follows each context; what follows a spread one is returned, as other shards hold more of it."""
        order = np.argsort(columns[-1])
        context, times = columns[-1][order], times[order]
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        sums = {c: np.add.reduceat(v.astype(np.int64), first) for c, v in (("total", times), ("n1", times == 1), ("n2", times == 2), ("more", times > 2))}
        context = context[first]
        own = ~np.isin(context, np.array(layout.spread, np.uint64))
        followers = np.stack([v[own] for v in sums.values()])
        layout.save("contexts", level, shard, context[own])
        layout.save("followers", level, shard, followers.astype(np.min_scalar_type(followers.max(initial=0))))
        return [{"level": level, "context": int(c), **{k: int(v[i]) for k, v in sums.items()}} for i, c in enumerate(context) if not own[i]]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        passing, found = rows[rows["grams"].isna()], rows[rows["grams"].notna()]
        if found.empty:
            return _complete(passing)
        shard = int(found["shard"].iloc[0])
        columns = [np.concatenate(c) for c in zip(*[_unpacked(g, level) for g in found["grams"]], strict=True)]
        times, raw = (np.frombuffer(b"".join(found[c]), "<i8") for c in ("times", "raw"))
        key, columns, (times, raw) = merged(columns, times, raw)
        # Most n-grams of two words or more occur once, so these are kept apart and need no count.
        single = (times == 1) & (level > 1)
        layout.save("once", level, shard, key[single])
        layout.save("often", level, shard, key[~single])
        layout.save("times", level, shard, times[~single].astype(np.min_scalar_type(times.max())))
        sums, lower = [{"level": level, "tokens": int(raw.sum()), **_tally(times)}], []
        if level == 1:
            layout.save("raw", level, shard, raw.astype(np.min_scalar_type(raw.max())))
        else:
            sums += contexts(shard, columns, times)
            # A lower order counts the different words before an n-gram, not its occurrences.
            _, columns, (times, raw) = merged(columns[:-1], np.ones(len(key), np.int64), raw)
            lower = [_blocks(layout, columns, times, raw)]
        return _complete(pd.concat([passing, pd.DataFrame(sums).assign(shard=shard), *lower], ignore_index=True))

    return blocks.groupBy("shard").applyInPandas(run, BLOCKS)


def frequent_contexts(texts: DataFrame, layout: Layout, share: float) -> tuple[int, ...]:
    """At most ``4 * shards`` contexts of each length that are common in a sample of the texts.

    They decide only how the counting is dealt out, never a count.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (r for batch in batches for r in _slices(batch, SLICE)):
            for context in grams(list(rows["text"]), layout.order)[0][1:]:
                kinds, times = np.unique(context, return_counts=True)
                common = times * 8 * layout.shards > len(context)
                yield pd.DataFrame({"context": kinds[common].astype(np.int64), "times": times[common]})

    found = texts.sample(share, seed=11).mapInPandas(run, "context long, times long").groupBy("context").agg(F.sum("times").alias("times"))
    return tuple(r.context for r in found.orderBy(F.desc("times"), "context").limit(4 * layout.shards * (layout.order - 1)).collect())


def discounts(sums: dict[str, int]) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more; fixed shares where the counts of counts allow no estimate."""
    n1, n2, n3, n4 = (sums[f"n{i}"] for i in range(1, 5))
    if min(n1, n2, n3):
        y = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        if (found[1:] > 0).all():
            return found
    return np.array([0, 0.5, 1.0, 1.5])


class Wanted:
    """Keys to look up: each once and in the order of the files, so a search runs through every file from start to end."""

    def __init__(self, layout: Layout, level: int, shard: np.ndarray, key: np.ndarray) -> None:
        order = np.argsort(key)
        order = order[np.argsort(shard[order], kind="stable")]
        key = key[order]
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        self.layout, self.level, self.key = layout, level, key[first]
        self.ends = np.searchsorted(shard[order][first], np.arange(layout.shards + 1))
        self.back = np.empty(len(order), np.int64)
        self.back[order] = np.cumsum(first) - 1

    def values(self, keys: str, values: str | None = None, rows: int = 0) -> np.ndarray:
        """The values stored for the keys, 0 for absent ones.  Without ``values``, 1 for every key that is there."""
        out = np.zeros((rows, len(self.key)) if rows else len(self.key), np.int64)
        for shard in np.flatnonzero(self.ends[:-1] < self.ends[1:]):
            begin, end = self.ends[shard : shard + 2]
            known, key = self.layout.load(keys, self.level, shard), self.key[begin:end]
            if len(known):
                at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                hit = np.flatnonzero(known[at] == key)
                out[..., begin + hit] = self.layout.load(values, self.level, shard)[..., at[hit]] if values else 1
        return out[..., self.back]


@dataclass(frozen=True)
class Model:
    """A counted model: its files, the sums of each level, and what follows the spread contexts."""

    layout: Layout
    sums: dict[int, dict[str, int]]
    common: dict[int, tuple[np.ndarray, np.ndarray]]

    @property
    def tokens(self) -> int:
        return self.sums[1]["tokens"]

    @property
    def words(self) -> int:
        return self.sums[1]["kinds"]

    def look_up(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For the last word of each n-gram: how often it was seen, and its probability after the words before it."""
        p = np.full(len(columns[0]), 1 / (self.words + 1))
        for level in range(1, self.layout.order + 1):
            taken, part = discounts(self.sums[level]), columns[:level]
            wanted = Wanted(self.layout, level, self.layout.shard(part), part[0] if level == 1 else mixed(part[-1], part[0]))
            times = wanted.values("once") + wanted.values("often", "times")
            if level == 1:
                seen_words = wanted.values("often", "raw")
                total, n1, n2, more = (self.sums[1][c] for c in ("total", "n1", "n2", "more"))
                total = np.full(len(times), total)
            else:
                total, n1, n2, more = self._followers(part[-1], level)
            seen = np.maximum(total, 1)
            kept = (times - taken[np.minimum(times, 3)]) / seen
            left = (taken[1] * n1 + taken[2] * n2 + taken[3] * more) / seen
            p = np.where(total > 0, kept + left * p, p)
        return seen_words, p

    def _followers(self, context: np.ndarray, level: int) -> np.ndarray:
        found = Wanted(self.layout, level, self.layout.shard([context]), context).values("contexts", "followers", 4)
        known, sums = self.common.get(level, (np.zeros(0, np.uint64), None))
        if len(known):
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            hit = known[at] == context
            found[:, hit] = sums[:, at[hit]]
        return found


def train(
    texts: DataFrame, order: int = 2, folder: str | None = None, sample: float = 0.01, shard_text: int = SHARD_TEXT
) -> Model:
    """Count the n-grams of all rows' ``text``.

    The model has a shard for every ``shard_text`` characters, but no more than Spark has shuffle partitions.

    ``folder`` must be a folder that all workers see as a path of their own, such as a mounted share; by default it is
    a new one in ``spark.checkpoint.dir``.  Null and empty texts have one token, their end; repeated rows count each.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    place = urlparse(folder or scratch_path(texts.sparkSession, "ngram-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers cannot map files of {place.scheme}:// into memory; name a mounted folder")
    os.makedirs(place.path, exist_ok=True)
    texts = texts.select("text")
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = min(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + characters // shard_text)
    layout = Layout(place.path, order, shards)
    layout = Layout(place.path, order, shards, frequent_contexts(texts, layout, sample))
    blocks = _count(texts, layout)
    for level in range(order, 0, -1):
        blocks = _merge(blocks, layout, level)
    found = blocks.groupBy("level", "context").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS]).collect()
    sums = {level: dict.fromkeys(SUMS, 0) for level in range(1, order + 1)}
    sums |= {r.level: {c: r[c] for c in SUMS} for r in found if r.context is None}
    common = {}
    for level in range(2, order + 1):
        rows = sorted((r.context, r.total, r.n1, r.n2, r.more) for r in found if r.level == level and r.context is not None)
        if rows:
            common[level] = np.array([r[0] for r in rows], np.uint64), np.array([r[1:] for r in rows], np.int64).T
    return Model(layout, sums, common)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text.

    ``score`` is the model's log10 probability of the text, its end included; ``10 ** (-score / n_tokens)`` is the
    perplexity.  ``base_score`` is that of a smoothed unigram model, and ``n_known`` counts the tokens that occur in
    the training texts.  Null and empty texts are scored for their end alone.  Null ids and repeated rows are kept,
    and columns other than ``doc_id`` and ``text`` are not read.
    """
    rows = documents.select(F.struct("doc_id").alias("row"), "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (r for batch in batches for r in _slices(batch, SLICE)):
            columns, lengths = grams(list(part["text"]), model.layout.order)
            starts = np.cumsum(lengths) - lengths
            counts, probabilities = model.look_up(columns)
            base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
            yield pd.DataFrame({
                "row": part["row"].to_numpy(), "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(probabilities), starts),
            })

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInPandas(run, f"row {kind}, n_tokens long, n_known long, base_score double, score double").select("row.*", "n_tokens", "n_known", "base_score", "score")
