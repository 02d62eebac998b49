"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Texts are counted once, into narrow rows that can be kept and joined cheaply.
A batch of changes holds the counts before and after: an insert has only the
new ones, a delete only the old ones, a revision both.  Only the differences
are summed, so a batch costs as much as it changes, whatever the corpus holds.
Each batch is committed under its own name; a batch that is delivered again
finds its commit and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricepulse.llm.bpe import Vocabulary, count_tokens
from pricepulse.sources import writes

KEYS = ("source", "lang", "tokenizer")
TOTALS = StructType([*[StructField(k, StringType()) for k in KEYS], StructField("documents", LongType()), StructField("tokens", LongType())])


def counts(documents: DataFrame, vocabularies: dict[str, Vocabulary]) -> DataFrame:
    """Tokens of every whole text by tokenizer version, as ``doc_id`` with ``KEYS`` and ``tokens``; 0 for null and empty texts."""
    rows = documents.select("doc_id", "source", "lang", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, vocabulary in vocabularies.items():
                yield batch[["doc_id", "source", "lang"]].assign(tokenizer=name, tokens=count_tokens(batch["text"], vocabulary))

    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, lang string, tokenizer string, tokens long")


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows of counts: ``after`` adds its documents, ``before`` takes its own away."""
    signed = [d.select(*KEYS, F.lit(s).alias("documents"), (F.col("tokens") * s).alias("tokens")) for d, s in ((before, -1), (after, 1)) if d is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(store: str, batch: str, signed: DataFrame) -> bool:
    """Add a batch of signed changes to the totals; False if the batch was committed before.

    Spark marks a write as complete only once all of it is there.  A batch that failed half-way has no mark, so it
    counts nothing until another attempt finishes.
    """
    return writes.add(_summed(signed), store, batch)


def totals(spark: SparkSession, store: str, batches: list[str]) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version after the named batches.

    Batches that are not committed count nothing.  Null sources and languages are groups of their own, null texts
    have no tokens but count as documents, and groups that changes have emptied are left out.
    """
    changed = writes.read(spark, store, TOTALS, names=batches)
    return _summed(changed).where((F.col("documents") != 0) | (F.col("tokens") != 0))
