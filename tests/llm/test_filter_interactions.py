import random
from itertools import permutations

import pytest

from pricepulse.llm import filter_interactions as interactions


def fails(rows, i):
    """The filters that a row fails, by comparing its text with all others."""
    number, _, text = rows[i]
    text = text or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    found = set()
    if len(words) < 200:
        found.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        found.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text):
        found.add("C")
    if any(c in "#$%&*|" for c in text):
        found.add("D")
    if number is not None and any(n is not None and n < number and (t or "") == text for n, _, t in rows):
        found.add("E")
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdé", k=draw.randint(1, 5)))
    long = [" ".join(word() for _ in range(260)) for _ in range(6)]
    texts = [*long, long[0] + " x", long[0][:-1], "A" + long[1], "#" + long[2], "same " * 300, "", None, "x", "X & Y", long[0], *[long[3]] * 30]
    made = [(i, ["en", "de", None, ""][i % 4], t) for i, t in enumerate(texts)]
    draw.shuffle(made)
    return [*made, made[0], (3, "de", "another text with a used id"), (None, "en", long[3]), (None, "en", None)]


@pytest.mark.parametrize("parts", [1, 6])
def test_audit_matches_brute_force(spark, rows, parts):
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(parts)
    marks = [(n, n % 2, int(n % 3 == 0)) for n in range(20)] + [(1, 0, 1), (None, 1, 1)]
    found = {(r.part, r.filter_order, r.step): r for r in interactions.audit(documents, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()}
    masks = [(lang or "", fails(rows, i), any(q == 1 for n, q, _ in marks if n is not None and n == number), any(t == 1 for n, _, t in marks if n is not None and n == number)) for i, (number, lang, _) in enumerate(rows)]
    parts = {m[0] for m in masks}
    assert len(found) == len(parts) * 600
    shapley = dict.fromkeys([(p, f) for p in parts for f in "ABCDE"], 0)
    for part in parts:
        for order in map("".join, permutations("ABCDE")):
            left = [m for m in masks if m[0] == part]
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                r = found[part, order, step]
                shapley[part, name] += len(removed)
                every = [m for m in masks if m[0] == part and name in m[1]]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(removed), len(every) - len(removed))
                assert r.unique_fails == sum(m[1] == {name} for m in every)
                assert (r.good_lost, r.toxic_lost) == (sum(m[2] for m in removed), sum(m[3] for m in removed))
    assert all(r.shapley == shapley[part, order[step - 1]] for (part, order, step), r in found.items())


def test_trie_holds_least_ids():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 7))) for _ in range(500)]
    trie = interactions.RadixTrie()
    ends = [trie.add(t, n) for n, t in enumerate(texts)]
    assert all(end.least == texts.index(t) for t, end in zip(texts, ends, strict=True))


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert interactions.audit(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
