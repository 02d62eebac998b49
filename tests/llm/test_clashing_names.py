"""Filtering, deduplicating, redacting and mixing keep columns that are named like their own helpers."""

from pyspark.sql import functions as F

from pricepulse.llm import mixing, quality, secrets, simhash

CLASHING = ("_counts", "_found", "_mix", "_copy", "blob", "spans", "hash", "fingerprint", "component_id", "n_words", "a.b")


def test_columns_pass_through(spark, documents):
    wide = documents.select("*", *[F.lit(name).alias(name) for name in CLASHING])
    labels = documents.where("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).alias("quality"), F.lit(0).alias("_counts"))
    for made in (quality.filtered(wide, labels), simhash.without_copies(wide), secrets.redacted(wide), mixing.mixed(wide)):
        assert made.columns == wide.columns
        rows = made.collect()
        assert rows and all(tuple(r)[-len(CLASHING):] == CLASHING for r in rows)
