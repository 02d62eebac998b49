import random

from pricepulse.llm import toxicity

# Stand-ins for insults, made up for the test.
STEMS = ["grobl", "snirk", "vexud"]


def made_up(n, seed):
    draw = random.Random(seed)
    parts = ["ba", "ke", "lu", "mi", "so", "tan", "er"]
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(draw.randint(5, 120))]
        if i % 6 == 0:
            words[draw.randrange(len(words))] = draw.choice(STEMS) + draw.choice(parts) + draw.choice(["", ",", "!"])
        rows.append((" ".join(words).capitalize(), int(i % 6 == 0)))
    return rows


def test_held_out_texts(spark):
    model = toxicity.fit(made_up(900, 1))
    tests = made_up(300, 2)
    odd = [(None, 0), ("", 0), ("ba ke " * 30_000, 0), ("bakelu" * 5_000, 0), ("kelumi" * 50 + STEMS[0] + "soba" + "lumike" * 50, 1)]
    rows = [(i, t, "x", y) for i, (t, y) in enumerate(tests + odd)]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id int, text string, score string, toxic int").repartition(3), model)
    by_id = {r.doc_id: r.score for r in scored.collect()}
    wrong = [i for i, _, _, y in rows if (by_id[i] >= 0.5) != bool(y)]
    assert len(by_id) == len(rows) and len(wrong) <= 3 and not [i for i in wrong if i >= len(tests) and i != len(rows) - 1]


def test_every_segment_of_a_long_dictionary_is_found():
    draw = random.Random(4)
    segments = list(dict.fromkeys("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=toxicity.SEGMENT)) for _ in range(600)))
    gains = toxicity._Gains("\0".join(segments).encode(), b"")
    assert [s for s in segments if gains[s] < 1] == []


def test_nothing_to_learn(spark, no_documents):
    assert toxicity.fit([]).rates == (0.0,) * 4
    assert toxicity.fit([("a b", 1), (None, 1)]).rates == (1.0,) * 4
    assert toxicity.score(no_documents, toxicity.fit([])).count() == 0


def test_examples_are_labelled_texts(spark, documents):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (None, 1), (9_999, 1), (60, 0)], "doc_id long, toxic int")
    assert len(toxicity.examples(documents, labels)) == 3
    assert len(toxicity.examples(documents, labels, rows=1)) <= 1


def test_repeated_id_gives_one_example(spark):
    documents = spark.createDataFrame([(i // 40, f"text {i}") for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1)], "doc_id long, toxic int")
    assert sorted(toxicity.examples(documents, labels)) == [("text 0", 1), ("text 40", 0), ("text 40", 1)]
