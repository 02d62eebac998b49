import os

import pytest

from pricepulse.llm import token_rollup
from pricepulse.llm.bpe import Vocabulary, count_tokens

ROWS = "doc_id int, text string, lang string, source string"


@pytest.fixture(scope="module")
def vocabularies(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return {v: Vocabulary.load(spark, f"{folder}/{v}.tiktoken") for v in ("byte_bpe_50k", "byte_bpe_multi_50k")}


def test_totals_follow_changes(spark, vocabularies, scratch):
    corpus = {1: ("one two three", "en", "a"), 2: ("vier fünf", "de", "a"), 3: (None, None, None), 4: ("", "en", "a"), 5: ("gone soon", "fr", "b")}
    counted = lambda docs: token_rollup.counts(spark.createDataFrame([(i, *d) for i, d in docs.items()], ROWS), vocabularies)

    def check(docs, batches):
        want = {}
        for text, lang, source in docs.values():
            for name, v in vocabularies.items():
                n, t = want.get((source, lang, name), (0, 0))
                want[source, lang, name] = n + 1, t + count_tokens([text], v)[0]
        got = {tuple(r)[:3]: tuple(r)[3:] for r in token_rollup.totals(spark, scratch, batches).collect()}
        assert got == want

    assert token_rollup.commit(scratch, "1", token_rollup.changes(None, counted(corpus)))
    check(corpus, ["1"])
    after = {**corpus, 2: ("vier fünf sechs sieben", "de", "a")}
    del after[5]
    change = token_rollup.changes(counted({2: corpus[2], 5: corpus[5]}), counted({2: after[2]}))
    assert token_rollup.commit(scratch, "2", change)
    assert not token_rollup.commit(scratch, "2", change)
    check(after, ["1", "2", "missing"])


def test_no_batches(spark, vocabularies, scratch):
    assert token_rollup.totals(spark, scratch, []).count() == 0
    assert token_rollup.commit(scratch, "none", token_rollup.changes(None, token_rollup.counts(spark.createDataFrame([], ROWS), vocabularies)))
    assert token_rollup.totals(spark, scratch, ["none"]).count() == 0
