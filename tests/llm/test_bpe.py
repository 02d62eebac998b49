import hashlib
import os

import numpy as np
import pytest

from pricepulse.llm import bpe


@pytest.fixture(scope="module")
def vocabulary(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.Vocabulary.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 1_024), (50, 20), (7, 3)])
def test_chunks_encode_like_the_whole(documents, texts, vocabulary, chunk, overlap):
    whole = bpe._encoding(vocabulary)
    encoded = bpe.encode(documents, vocabulary, chunk, overlap)
    got = [r for r in encoded.collect() if r.doc_id is not None]
    assert len(got) == len(texts) + 1
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(r.ids) // 4
    decoded = {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, vocabulary).collect()}
    assert all(decoded[i] == (t or "").encode() for i, t in enumerate(texts))


def test_text_without_spaces_is_cut(vocabulary):
    """Each text has boundaries in every overlap, and its pieces encode as the whole does."""
    texts = ["\u6587\u5b57\u3001\u4e00\u4e8c\u4e09\u3002" * 90, '{"a1":"it\'s","b":[22,"\u00e9\u00e9x\'ll9"]}' * 20, "x'sy'1\u00b2\u00bd\u216bz'" * 60]
    encode = bpe._encoding(vocabulary).encode_ordinary
    for text in texts:
        for start in (0, 1, 2, 3):
            cuts = [start + p for p in bpe.boundaries(text[start:], False)]
            assert max(b - a for a, b in zip(cuts, cuts[1:], strict=False)) < 20
            pieces = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
            assert [t for piece in pieces for t in encode(piece)] == encode(text)


def test_decoded_digest(spark, documents, texts, vocabulary):
    rows = bpe.encode(documents, vocabulary, 50, 20, decoded=True).collect()
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows if r.doc_id is not None)


def test_empty_table(no_documents, vocabulary):
    assert bpe.decode(bpe.encode(no_documents, vocabulary), vocabulary).count() == 0
