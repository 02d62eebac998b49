import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricepulse.llm import merkle

KINDS = "doc_id long, source string, lang string, n_chars long, text string, path string, at string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes, at):
    """The top over some nodes, and the siblings of one of them on the way there."""
    siblings = []
    while len(nodes) > 1:
        run = at // 16 * 16
        siblings += [n for i, n in enumerate(nodes[run : run + 16], run) if i != at]
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], siblings


def expected(rows):
    """Root, and for each row its leaf, subroot and proof."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == s) for s in sources}
    subroots = [climb([n for *_, n in trees[s]], 0)[0] for s in sources]
    found = set()
    for k, s in enumerate(sources):
        above = climb(subroots, k)[1]
        for at, (known, number, node) in enumerate(trees[s]):
            found.add((number if known else None, node, subroots[k], digest(*climb([n for *_, n in trees[s]], at)[1], *above)))
    return climb(subroots, 0)[0], found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    sizes = {"hot": 300, None: 17, "": 1, "é": 16, **{f"s{i}": 1 + i % 3 for i in range(20)}}
    made = [(n, s) for s, size in sizes.items() for n in draw.sample(range(-5, 9_000), size)] + [(None, "hot"), (7, "hot"), (7, "hot")]
    made = [(n, s, draw.choice(["en", None]), draw.choice([3, None]), draw.choice(["Some Text é", "lower", "", None, "X" * 5_000]), "p", "a", "t") for n, s in made]
    return [*made, made[0]]


@pytest.mark.parametrize("levels", [3, 1])
def test_manifest_matches_plain_tree(spark, rows, levels):
    changed = {"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))}
    found = merkle.manifest(spark.createDataFrame(rows, KINDS).repartition(4), changed, levels).collect()
    root, want = expected(rows)
    assert len(found) == len(rows)
    assert {r.root for r in found} == {root}
    assert {(r.doc_id, r.leaf, r.subroot, r.proof_sha256) for r in found} == want
    assert all((r.folded_root == root) == (r.leaf in {leaf(x) for x in rows if x[0] is None or x[0] % 2 or x[4] in (None, "", "lower")}) for r in found)


def test_folded_root_is_the_changed_tables_root(spark):
    rows = [(i, "ab"[i % 2], "en", 1, f"Text {i}") for i in range(50)]
    changed = {"text": F.when(F.col("doc_id") == 21, F.lit("new")).otherwise(F.col("text"))}
    found = {r.doc_id: r.folded_root for r in merkle.manifest(spark.createDataFrame(rows, KINDS[: KINDS.index(", path")]), changed).collect()}
    rows[21] = (*rows[21][:4], "new")
    assert found[21] == expected(rows)[0] != found[20]


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x")], KINDS[: KINDS.index(", path")])
    row = merkle.manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert merkle.manifest(one.where("false")).count() == 0
