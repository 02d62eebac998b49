import re
from collections import defaultdict

from pyspark.sql import functions as F

from pricepulse.llm import mixing


def filled(sizes, weights, most):
    """Targets by sharing again and again what is over the limits."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_sources_meet_their_targets(documents):
    rows = documents.select("doc_id", "source", "text").collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    source = {r.doc_id: r.source for r in rows}
    want = filled(dict(sizes), (1, 2, 3), 3)
    mix = mixing.mix(documents).collect()
    assert len(mix) == len(rows)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in mix:
        s = source[r.doc_id]
        assert 0 <= r.copies <= 3 and r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6
        taken[s] += r["size"] * r.copies
        longest[s] = max(longest[s], r["size"])
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in want)
    assert sorted(map(str, mix)) == sorted(map(str, mixing.mix(documents.repartition(2)).collect()))


def test_targets_stop_at_the_limit(spark):
    sizes = {"a": 10, "b": 0, "c": 1000, "d": 70, None: 25}
    table = spark.createDataFrame([("1" if s is None else f"0{s}", n) for s, n in sizes.items()], "key string, source_size long")
    want = filled(sizes, (1, 2, 3), 3)
    got = {None if r.key == "1" else r.key[1:]: r.target for r in mixing.source_targets(table).collect()}
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_the_mix_repeats_whole_rows(documents, no_documents):
    mixed = mixing.mixed(documents)
    assert mixed.columns == documents.columns
    counts = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    want = {r.doc_id: r.n for r in mixing.mix(documents).groupBy("doc_id").agg(F.sum("copies").alias("n")).collect() if r.n}
    assert counts == want
    assert mixing.mix(no_documents).count() == 0 and mixing.mixed(no_documents).count() == 0
