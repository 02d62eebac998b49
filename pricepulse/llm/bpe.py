"""Byte-level BPE encoding and decoding with overlapping chunks for long texts.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
A chunk starts at an arbitrary place, so its first pre-tokens may be wrong; from
the first boundary that it shares with the chunk before, both agree.  The pieces
between these places are encoded in parallel and joined again.  A text whose
chunks never agree (a run of one kind of character longer than the overlap) is
encoded whole.  Token ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from unicodedata import category

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepulse.llm.common import stored

# Splits a text into pre-tokens; BPE never merges across them.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The longest look-ahead of the pattern: boundaries nearer to a chunk's end may depend on what follows.
LOOK_AHEAD = 3


@dataclass(frozen=True)
class Vocabulary:
    """The content of a rank file (base64 token and rank in each line)."""

    ranks: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a rank file from any file system that Spark reads; its size is that of a vocabulary."""
        return cls(bytes(spark.read.format("binaryFile").load(path).first().content))


@lru_cache(maxsize=4)
def _encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines()) if token}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(texts: pd.Series, vocabulary: Vocabulary) -> list[int]:
    """Number of tokens of each text; 0 for null."""
    encode = _encoding(vocabulary).encode_ordinary
    return [len(encode(t)) if t else 0 for t in texts]


def _slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """Smaller batches, so that a worker holds the tokens of few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _encoded(rows: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``ids``, and by ``decoded_sha256`` if ``decoded``."""
    keep = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(vocabulary)
        for batch in _slices(batches):
            tokens = [encoding.encode_ordinary(t or "") for t in batch["text"]]
            made = batch[keep].assign(n_tokens=[len(t) for t in tokens], ids=[np.array(t, "<u4").tobytes() for t in tokens])
            yield made.assign(decoded_sha256=[sha256(encoding.decode_bytes(t)).hexdigest() for t in tokens]) if decoded else made

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInPandas(run, ", ".join([*kinds, "n_tokens long", "ids binary"] + ["decoded_sha256 string"] * decoded))


def _kind(char: str) -> str:
    return "letter" if char.isalpha() else "number" if char.isnumeric() else "other"


def _always_split(before: str, after: str) -> bool:
    """Whether a pre-token ends between two characters whatever else the text holds.

    That is so before a space or line break, and between letters, numbers and other characters but for an apostrophe,
    which may begin a pre-token like ``'s``.  Rare scripts and unassigned characters are left out, as libraries may
    class them differently.
    """
    if before.isspace():
        return False
    if after in " \n":
        return True
    known = all(c < "\uffff" and category(c) not in ("Cn", "Co", "Cs") for c in (before, after))
    return known and not after.isspace() and before != "'" and _kind(before) != _kind(after)


def boundaries(chunk: str, final: bool) -> list[int]:
    """Pre-token boundaries that depend on the two characters beside them alone.

    They are right wherever a chunk begins, and a piece that ends there encodes as it does in the text.
    """
    end = len(chunk) if final else len(chunk) - LOOK_AHEAD
    places = (m.end() for m in regex.finditer(SPLIT, chunk))
    return [p for p in places if p < end and _always_split(chunk[p - 1], chunk[p])]


def _chunks(long: DataFrame, size: int, overlap: int) -> DataFrame:
    """Chunks of long texts, with the boundaries each sees in the overlaps at its two ends."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                starts = range(0, len(text), size)
                yield pd.DataFrame({"row": row, "part": range(len(starts)), "at": starts, "last": [s + size >= len(text) for s in starts], "text": [text[s : s + size + overlap] for s in starts]})

    def pre_tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [boundaries(t, last) for t, last in zip(batch["text"], batch["last"], strict=True)]
            yield batch.assign(
                head=[[at + p for p in places if p < overlap] for at, places in zip(batch["at"], found, strict=True)],
                tail=[[at + p for p in places if p >= size] for at, places in zip(batch["at"], found, strict=True)],
            )

    kinds = "row string, part long, at long, last boolean, text string"
    cuts = long.mapInPandas(cut, kinds).repartition("row", "part")
    return stored(cuts.mapInPandas(pre_tokenise, f"{kinds}, head array<long>, tail array<long>"), "bpe-chunks")


def _joined(pieces: DataFrame) -> DataFrame:
    """Put the ids of each text's pieces together in order."""
    parts = F.array_sort(F.collect_list(F.struct("part", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("row").agg(F.sum("n_tokens").alias("n_tokens"), ids.alias("ids"))


def encode(documents: DataFrame, vocabulary: Vocabulary, chunk: int = 65_536, overlap: int = 1_024, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every whole text, as one pass over the text would encode it.

    Texts over ``chunk`` characters are encoded in pieces.  Null and empty texts have no tokens, special tokens are
    ordinary text, null ids and repeated rows are kept, and columns other than ``doc_id`` and ``text`` are not read.
    With ``decoded``, the ids are also decoded and ``decoded_sha256`` has the digest of the bytes.
    """
    rows = documents.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = _encoded(rows.where(~is_long), vocabulary, decoded)
    long = stored(rows.where(is_long).withColumn("row", F.uuid()), "bpe-long")
    chunks = _chunks(long.select("row", "text"), chunk, overlap)
    order = Window.partitionBy("row").orderBy("part")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    begins = chunks.select("row", "part", F.when(F.col("part") == 0, 0).otherwise(shared).alias("begin"))
    cuts = stored(
        begins.withColumn("end", F.lead("begin").over(order))
        .withColumn("apart", F.max(F.col("begin").isNull()).over(Window.partitionBy("row"))),
        "bpe-cuts",
    )
    own = F.substring("text", (F.col("begin") - F.col("at") + 1).cast("int"), F.coalesce(F.col("end") - F.col("begin"), F.length("text")).cast("int"))
    pieces = chunks.join(cuts.where("not apart"), ["row", "part"]).select("row", "part", own.alias("text"))
    joined = _joined(_encoded(pieces, vocabulary))
    whole = _encoded(long.join(cuts.where("apart").select("row").distinct(), "row", "left_semi").select("row", "text"), vocabulary)
    done = long.select("row", "doc_id").join(joined.unionByName(whole), "row").select("doc_id", "n_tokens", "ids")
    if decoded:
        again = decode(done.withColumn("same", F.col("ids")), vocabulary)
        done = again.select("doc_id", "n_tokens", F.col("same").alias("ids"), digest("decoded").alias("decoded_sha256"))
    return short.unionByName(done)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` by ``decoded``: the raw bytes of the tokens, put together; none for null."""
    keep = [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode_bytes = _encoding(vocabulary).decode_bytes
        for batch in _slices(batches):
            yield batch[keep].assign(decoded=[decode_bytes(np.frombuffer(i or b"", "<u4").tolist()) for i in batch["ids"]])

    kinds = [f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in keep]
    return encoded.mapInPandas(run, ", ".join([*kinds, "decoded binary"]))


def digest(binary: str) -> Column:
    """SHA-256 of a binary column in lower-case hexadecimal digits."""
    return F.sha2(F.col(binary), 256)
