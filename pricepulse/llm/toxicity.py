"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled texts, one on toxic and
one on ordinary language.  A text is read in windows (its words, long ones cut
with an overlap); a window that the toxic dictionary compresses better by a
calibrated number of bytes is a hit, and the number of hits gives the score.

Toxic texts consist mostly of ordinary language, so the trainer keeps only the
segments that set a class apart: it ranks byte segments by how strongly their
document frequencies differ and drops the words a chosen segment explains
before it picks the next.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 5
WINDOW, STEP = 48, 40
# Evidence (likelihood ratio) a segment needs, and the bytes a hit must save; calibration picks among these.
EVIDENCE = (12.0, 20.0, 40.0, 80.0)
GAINS = (1, 2, 3)
# Frames around each window that both dictionaries treat alike: the head makes zstd write a compressed
# block, the tail keeps the window clear of the last bytes, in which zstd looks for no match.
HEAD, TAIL = bytes(range(1, 17)), bytes(range(200, 212))
CACHE_WINDOWS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, the bytes a hit saves, and the share of toxic texts with 0, 1, 2 and more hits."""

    toxic: bytes
    ordinary: bytes
    gain: int
    rates: tuple[float, float, float, float]


def windows(text: str | None) -> list[str]:
    """The lower-cased words of a text; words over ``WINDOW`` characters in overlapping parts."""
    words = (text or "").lower().split()
    if all(len(w) <= WINDOW for w in words):
        return words
    return [w[i : i + WINDOW] for w in words for i in range(0, max(1, len(w) - (WINDOW - STEP)), STEP)]


def _framed(window: str) -> bytes:
    return b" " + window.encode("utf-8", "replace") + b" "


def _segments(framed: bytes) -> set[bytes]:
    return {framed[i : i + SEGMENT] for i in range(len(framed) - SEGMENT + 1)}


def _evidence(toxic: int, n_toxic: int, ordinary: int, n_ordinary: int) -> float:
    """Likelihood ratio that a segment is commoner in toxic texts; 0 unless it is 20 times as common."""
    a, b = min(toxic, n_toxic), min(ordinary, n_ordinary)
    if b / n_ordinary > 0.05 * a / n_toxic:
        return 0.0

    def fit(k: int, n: int, p: float) -> float:
        return (k * math.log(p) if k else 0.0) + ((n - k) * math.log(1 - p) if n > k else 0.0)

    both = (a + b) / (n_toxic + n_ordinary)
    return 2 * (fit(a, n_toxic, a / n_toxic) + fit(b, n_ordinary, b / n_ordinary) - fit(a, n_toxic, both) - fit(b, n_ordinary, both))


def _toxic_segments(toxic: Counter, ordinary: Counter, n_toxic: int, n_ordinary: int) -> list[tuple[float, bytes]]:
    """Segments by falling evidence; each is judged on the words that no earlier one explains."""
    words = [(_framed(w), n) for w, n in toxic.items()]
    seen, holders, other = Counter(), defaultdict(list), Counter()
    for i, (word, n) in enumerate(words):
        for s in _segments(word):
            seen[s] += n
            holders[s].append(i)
    for w, n in ordinary.items():
        for s in _segments(_framed(w)):
            if s in seen:
                other[s] += n
    heap = [(-_evidence(n, n_toxic, other[s], n_ordinary), s) for s, n in seen.items() if n > 1]
    heapq.heapify(heap)
    chosen, explained = [], set()
    while heap and -heap[0][0] >= EVIDENCE[0]:
        _, s = heapq.heappop(heap)
        now = _evidence(seen[s], n_toxic, other[s], n_ordinary)
        if heap and now < -heap[0][0]:
            if now >= EVIDENCE[0]:
                heapq.heappush(heap, (-now, s))
            continue
        if now < EVIDENCE[0]:
            continue
        chosen.append((now, s))
        for i in holders[s]:
            if i not in explained:
                explained.add(i)
                for part in _segments(words[i][0]):
                    seen[part] -= words[i][1]
    return chosen


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor that finds every position of its dictionary.

    zstd loads only as much of a dictionary as its hash and chain tables can index, so they grow with it.  Windows
    over 14 bits would index it in rows, which drop positions when they are full; matches may lie further back anyway.
    """
    size = max(8, len(content + HEAD).bit_length())
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_LAZY2, min_match=SEGMENT,
        window_log=14, hash_log=size + 1, chain_log=size, search_log=4, target_length=8,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content + HEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class _Gains(dict):
    """Bytes that the toxic dictionary saves on a window against the ordinary one, each window once."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)

    def __missing__(self, window: str) -> int:
        if len(self) >= CACHE_WINDOWS:
            self.clear()
        data = HEAD + _framed(window) + TAIL
        gain = self[window] = len(self.ordinary.compress(data)) - len(self.toxic.compress(data))
        return gain


def _hits(text: str | None, gains: _Gains, gain: int) -> int:
    return sum(gains[w] >= gain for w in windows(text))


def fit(examples: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the examples and calibrate the thresholds on the rest.

    Without examples of both classes nothing is learned: every text gets the share of toxic examples (0 if none).
    """
    examples = [(text, int(toxic)) for text, toxic in examples]
    examples.sort(key=lambda x: x[1])
    training = [x for i, x in enumerate(examples) if i % 3]
    held = [x for i, x in enumerate(examples) if i % 3 == 0]
    n_toxic = sum(toxic for _, toxic in training)
    n_ordinary = len(training) - n_toxic
    if not n_toxic or not n_ordinary:
        share = sum(toxic for _, toxic in examples) / len(examples) if examples else 0.0
        return ToxicityModel(b"", b"", 1, (share,) * 4)
    counts = (Counter(), Counter())
    for text, toxic in training:
        counts[toxic].update(set(windows(text)))
    chosen = _toxic_segments(counts[1], counts[0], n_toxic, n_ordinary)
    common = [_framed(w) for w, _ in sorted(counts[0].items(), key=lambda x: (-x[1], x[0]))[: len(chosen)]]
    best: tuple[tuple, ToxicityModel] | None = None
    for least in EVIDENCE:
        segments = [s for e, s in chosen if e >= least]
        toxic, ordinary = b"\0".join(segments[::-1]), b"\0".join(common[: len(segments)][::-1])
        gains = _Gains(toxic, ordinary)
        for gain in GAINS:
            groups = [[0, 0] for _ in range(4)]
            for text, label in held:
                groups[min(3, _hits(text, gains, gain))][label] += 1
            rates, highest = [], 0.0
            for no, yes in groups:
                highest = max(highest, (yes + 0.1) / (no + yes + 1))
                rates.append(highest)
            right = sum(yes if p >= 0.5 else no for (no, yes), p in zip(groups, rates, strict=True))
            if best is None or (right, least, gain) > best[0]:
                best = (right, least, gain), ToxicityModel(toxic, ordinary, gain, tuple(rates))
    return best[1]


def examples(documents: DataFrame, labels: DataFrame, rows: int = 6_000) -> list[tuple[str | None, int]]:
    """At most ``rows`` labelled texts, chosen by a hash of their id; a repeated id gives one text for each of its labels."""
    few = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", "toxic").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(few), "doc_id")
    found = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    return [(r.text, r.toxic) for r in sorted(found, key=lambda r: (hash(r.doc_id) * 2654435761 % 2**32, r.toxic, r.text or ""))]


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``hits`` (toxic windows) of every whole text.

    A null or empty text has no windows and gets the score of texts without hits.  Repeated rows are scored
    each; columns other than ``doc_id`` and ``text`` are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = _Gains(model.toxic, model.ordinary)
        for batch in batches:
            hits = [_hits(text, gains, model.gain) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.rates[min(3, n)] for n in hits], "hits": hits})

    columns = documents.select("doc_id", "text")
    return columns.mapInPandas(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double, hits long")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for testing: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
