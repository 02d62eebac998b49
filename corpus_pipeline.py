"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage is written as Parquet to the shared checkpoint folder and read again
as the next one's input, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.llm import bpe, mixing, quality, secrets, simhash
from pricepulse.llm.common import read, stored
from pricepulse.llm.queries import vocabulary


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the base rules and the list learned from the labels reject, null and empty texts among it."""
    return quality.filtered(docs, read(spark, sf_dir, "labels"))


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; of repeated rows and null ids too."""
    return simhash.without_copies(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; null texts stay null."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document may come several times or not at all."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and a digest of the text decoded from them; null texts have no tokens."""
    return bpe.encode(docs, vocabulary(spark), decoded=True)


STAGES = [
    ("quality rules", good_documents),
    ("SimHash near-dedup", single_documents),
    ("secret scans", clean_documents),
    ("mixing sources to target weights", mixed_documents),
    ("byte-level BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
