import random
import tracemalloc
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pytest

from pricepulse.llm import ngram_model


class PlainModel:
    """The same model over plain dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {order: Counter(g for t in texts for g in self.grams(t))}
        for k in range(order - 1, 0, -1):
            self.counts[k] = Counter(g[1:] for g in self.counts[k + 1])
        self.raw = Counter(g[-1] for t in texts for g in self.grams(t))
        self.after = {k: defaultdict(list) for k in self.counts}
        for k, counts in self.counts.items():
            for g, n in counts.items():
                self.after[k][g[:-1]].append(n)

    def grams(self, text):
        words = ["<s>"] * (self.order - 1) + (text or "").encode().lower().split() + ["</s>"]
        return [tuple(words[i : i + self.order]) for i in range(len(words) - self.order + 1)]

    def taken(self, k, n):
        counts = Counter(self.counts[k].values())
        return ngram_model.discounts({f"n{i}": counts[i] for i in range(1, 5)})[min(n, 3)]

    def p(self, gram):
        if not gram:
            return 1 / (len(self.raw) + 1)
        followers = self.after[len(gram)].get(gram[:-1])
        if not followers:
            return self.p(gram[1:])
        n = self.counts[len(gram)][gram]
        left = sum(self.taken(len(gram), m) for m in followers)
        return (n - self.taken(len(gram), n) + left * self.p(gram[1:])) / sum(followers)

    def score(self, text):
        return sum(log10(self.p(g)) for g in self.grams(text))


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(6)
    text = lambda n: " ".join(draw.choice("the The of of a é xx yy ZZ w1 w2 w3 w4 w5 w6".split()) for _ in range(n))
    return [text(draw.randint(1, 40)) for _ in range(60)] + [None, "", "the \t\n of", *["a copy of a text"] * 5]


@pytest.mark.parametrize(("order", "sample", "shard_text"), [(2, 0.0, 100), (3, 1.0, 100), (2, 1.0, 1_000_000)])
def test_scores_match_plain_model(spark, corpus, order, sample, shard_text):
    texts = spark.createDataFrame([(t,) for t in corpus], "text string").repartition(3)
    model = ngram_model.train(texts, order, sample=sample, shard_text=shard_text)
    assert (model.layout.shards > 1) == (shard_text == 100)
    assert bool(model.layout.spread) == bool(sample)
    plain = PlainModel(corpus, order)
    new = [*corpus, "the of never seen words", "of", "unknown"]
    rows = [(i, t, "x") for i, t in enumerate(new)] + [(None, "of", "x"), (0, new[0], "x")]
    found = ngram_model.score(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert len(found) == len(rows)
    assert (model.tokens, model.words) == (sum(plain.raw.values()), len(plain.raw))
    for r in found:
        text = "of" if r.doc_id is None else new[r.doc_id]
        counts = [plain.raw[g[-1]] for g in plain.grams(text)]
        assert (r.n_tokens, r.n_known) == (len(counts), sum(n > 0 for n in counts))
        assert isclose(r.score, plain.score(text), rel_tol=1e-9)
        assert isclose(r.base_score, sum(log10((n + 0.1) / (model.tokens + 0.1 * (model.words + 1))) for n in counts), rel_tol=1e-9)


def test_probabilities_sum_to_one(corpus):
    plain = PlainModel(corpus, 3)
    for context in [("<s>", "<s>"), (b"of", b"the"), (b"of", b"never"), (b"never", b"seen")]:
        assert isclose(sum(plain.p((*context, w)) for w in [*plain.raw, "another"]), 1)


def test_packing_keeps_words():
    columns = [np.arange(5, dtype=np.uint64) << np.uint64(40), np.arange(5, dtype=np.uint64)]
    assert all((a == b).all() for a, b in zip(ngram_model._unpacked(ngram_model._packed(columns), 2), columns, strict=True))


def test_counting_takes_little_memory():
    """Sorting, counting and packing the n-grams of all shards at once would take 88 bytes a token."""
    draw = np.random.default_rng(8)
    waiting = [[draw.integers(0, 1 << ngram_model.BITS, 100_000, np.uint64) for _ in range(2)] for _ in range(4)]
    tracemalloc.start()
    try:
        found = sum(len(times) // 8 for block in ngram_model._counted(waiting, ngram_model.Layout("", 2, 50)) for times in block["times"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 400_000 and peak < 60 * found


def test_nothing_to_learn_or_score(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = ngram_model.train(none)
    assert ngram_model.score(none, model).count() == 0
    row = ngram_model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.score, row.base_score) == (3, 0, 0, 0)
