"""The corpus operators applied to the stored tables, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.llm import (
    bpe, filter_interactions, hash_forest, merkle, mixing, ngram_model, quality, secrets, simhash, token_rollup, toxicity, url_filter, warc,
)
from pricepulse.llm.common import read, stored
from pricepulse.runtime import scratch_path

RANKS = "byte_bpe_50k.tiktoken"


def vocabulary(spark: SparkSession, ranks: str = RANKS) -> bpe.Vocabulary:
    """A rank file of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], ranks), "rb") as file:
        return bpe.Vocabulary(file.read())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.score(documents, toxicity.fit(toxicity.examples(documents, labels)))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    mix = mixing.mix(read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    encoded = bpe.encode(read(spark, data_dir, "documents"), vocabulary(spark), decoded=True)
    return encoded.select("doc_id", "n_tokens", bpe.digest("ids").alias("ids_sha256"), "decoded_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.scan(read(spark, data_dir, "documents"), "doc_id")
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    return found.select(
        "doc_id", *[F.size(secrets.of_kinds("spans", kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(secrets.as_text(secrets.of_kinds("spans", *kinds)), 256).alias("base_sha256"),
        secrets.as_text(F.col("spans")).alias("spans"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer, before and after low-quality documents are withdrawn.

    ``all_documents`` and ``all_tokens`` cover the whole corpus, ``documents`` and ``tokens`` what stays of it.
    """
    store = scratch_path(spark, "token-totals")
    counted = stored(token_rollup.counts(read(spark, data_dir, "documents"), {RANKS: vocabulary(spark)}), "token-counts")
    low = read(spark, data_dir, "labels").where("quality = 0").select("doc_id")
    token_rollup.commit(store, "arrival", token_rollup.changes(None, counted))
    token_rollup.commit(store, "withdrawal", token_rollup.changes(counted.join(low, "doc_id", "left_semi"), None))
    names = {"documents": "all_documents", "tokens": "all_tokens"}
    arrived = token_rollup.totals(spark, store, ["arrival"]).withColumnsRenamed(names)
    left = token_rollup.totals(spark, store, ["arrival", "withdrawal"])
    both = left.unionByName(arrived, allowMissingColumns=True).groupBy(*token_rollup.KEYS)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*names, *names.values())])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the trees learned from the rules."""
    return url_filter.judge(read(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.as_hex("fingerprint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return hash_forest.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_derivatives(spark: SparkSession, data_dir: str, captured_at: str = "2026-03-02T00:00:00Z") -> DataFrame:
    """Metadata and plain-text records of every page.  The table has no capture times, so the caller gives one."""
    return warc.derivatives(warc.responses(read(spark, data_dir, "pages"), captured_at), keep=("page_id",))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base rules and the learned list keep it."""
    return quality.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order of the text filters keeps, removes and loses at each step, by language."""
    return filter_interactions.audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def dataset_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents, checked against copies of which about a fifth had their text lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    copies = {"text": F.when(chosen, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))}
    proofs = merkle.manifest(read(spark, data_dir, "documents"), copies)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of those that are not held out."""
    documents = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = ngram_model.train(documents.where(~held_out))
    scored = ngram_model.score(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
