import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from pricepulse.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(documents, texts):
    rows = [r for r in quality.statistics(documents).collect() if r.doc_id is not None]
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r)[1:6] == plain_counts(texts[r.doc_id])


def test_learned_list_matches_its_expression(spark):
    draw = np.random.default_rng(0)
    n = 1_500
    counts = pd.DataFrame({c: draw.integers(0, 50, n) for c in quality.COUNTS}, dtype="int64")
    counts["n_words"] = draw.integers(20, 400, n)
    counts["word_chars"] = counts["n_words"] * draw.integers(3, 9, n)
    bad = ((counts.n_symbols / counts.n_words > 0.5) | ((counts.n_upper / counts.word_chars > 0.05) & (counts.n_words < 150))).to_numpy()
    ratios = pd.DataFrame({f: counts[f] if f not in quality.RATIOS else counts[quality.RATIOS[f][0]] / counts[quality.RATIOS[f][1]].clip(lower=1) for f in quality.FEATURES})
    rules = quality.learn(ratios[:1000], bad[:1000])
    assert rules
    frame = spark.createDataFrame(counts.assign(id=range(n)))
    got = np.array([r.hit is not None for r in frame.select("id", quality.rejected(rules).alias("hit")).orderBy("id").collect()])
    assert (got[1000:] == bad[1000:]).mean() > 0.95
    assert (got == np.logical_or.reduce([quality.covered(r, ratios) for r in rules])).all()


def test_verdicts(spark, documents, no_documents):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdef", k=5))
    # Low-quality texts made up for the test: every word carries symbols.
    texts = [" ".join(word() + ("###" if i % 4 == 0 else "") for _ in range(40)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(None, 0), (3, None)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 4 > 0) for r in quality.judge(docs, labels).collect())
    assert sorted(r.doc_id for r in quality.filtered(docs, labels).collect()) == [i for i in range(400) if i % 4]
    assert quality.filtered(documents, labels).columns == documents.columns
    unlearned = quality.judge(documents, labels.where("false"))
    assert unlearned.where("kept = base_failed").count() == 0
    assert quality.judge(no_documents, labels).count() == 0


def test_repeated_id_gives_one_example(spark, monkeypatch):
    documents = spark.createDataFrame([(i // 40, "word " * (i + 1)) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0)], "doc_id long, quality int")
    learned = []
    monkeypatch.setattr(quality, "learn", lambda rows, bad: learned.append((list(rows["n_words"]), list(bad))) or [])
    quality.judge(documents, labels)
    assert learned == [([1, 41], [False, True])]
