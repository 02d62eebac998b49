import base64
import hashlib
import os

import corpus_pipeline
import pytest

from pricepulse.llm import queries
from pricepulse.llm.common import read


@pytest.fixture
def single_bytes(tmp_path, monkeypatch):
    """A vocabulary in which each byte is a token."""
    lines = [base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)]
    (tmp_path / queries.RANKS).write_bytes(b"\n".join(lines))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def test_stages_pass_documents_on(spark, small_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = read(spark, small_dir, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).cache()
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        ids = kept
        assert (docs.columns == columns) == (stage is not corpus_pipeline.encoded_documents)


def test_last_stage_decodes_its_ids(spark, single_bytes):
    texts = {1: "one two é", 2: "", 3: "long " * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.encoded_documents(spark, docs, "").collect()
    assert {r.doc_id: (r.n_tokens, len(r.ids), r.decoded_sha256) for r in rows} == {
        i: (len(t.encode()), 4 * len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()
    }


def test_token_totals_cover_all_documents(spark, single_bytes, tmp_path):
    docs = [(1, "abc", "en", "a"), (2, "de", "en", "a"), (3, "fghi", "en", None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = queries.token_totals(spark, str(tmp_path)).collect()
    assert {r.source: (r.all_documents, r.all_tokens, r.documents, r.tokens) for r in rows} == {"a": (2, 5, 1, 3), None: (1, 4, 0, 0)}
