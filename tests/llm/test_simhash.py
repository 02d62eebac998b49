import random

import pytest
import xxhash

from pricepulse.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    group = {v: v for v in values}
    for a in group:
        for b in group:
            if a < b and (a ^ b).bit_count() <= radius and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {v: new if g == old else g for v, g in group.items()}
    return group


@pytest.mark.parametrize("limit", [simhash.SHARD_LIMIT, 2])
def test_groups_match_all_pairs(documents, texts, monkeypatch, limit):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", limit)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = plain_groups(sorted(set(prints.values())), 2)
    lowest = {}
    for i, v in prints.items():
        lowest[group[v]] = min(i, lowest.get(group[v], i))
    rows = [r for r in simhash.near_duplicates(documents).collect() if r.doc_id is not None]
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.fingerprint % 2**64 == prints[r.doc_id]
        assert r.component_id == lowest[group[prints[r.doc_id]]]


def test_chains_and_large_shards(spark, monkeypatch):
    draw = random.Random(1)
    values = [draw.getrandbits(64)]
    while len(values) < 300:  # every value lies within two bits of an earlier one, or far away
        near = draw.choice(values) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
        values.append(near if draw.random() < 0.9 else draw.getrandbits(64))
    want = plain_groups(sorted(set(values)), 2)
    for limit in (4_096, 3):
        monkeypatch.setattr(simhash, "SHARD_LIMIT", limit)
        frame = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in set(values)], "fingerprint long")
        found = {r.node % 2**64: r.component % 2**64 for r in simhash.components(simhash.links(frame)).collect()}
        groups = {}
        for v in want:
            groups.setdefault(want[v], set()).add(found.get(v, v))
        assert all(len(g) == 1 for g in groups.values()) and len({min(g) for g in groups.values()}) == len(groups)


def test_tree_search():
    draw = random.Random(2)
    values = {draw.getrandbits(10) for _ in range(300)}
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 1024, 37):
        assert sorted(tree.within(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(5)
    a, b, c, d = (" ".join("".join(draw.choices("abcdef", k=5)) for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (3, d), (None, d)]
    kept = simhash.without_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def test_empty_table(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0
