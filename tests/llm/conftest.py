"""Texts made up for the tests, with odd cases among them."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, target string"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(["ba", "ke", "lu", "mi", "so", "é"], k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    draw = random.Random(3)
    plain = [sentence(draw, draw.randint(12, 300)) for _ in range(60)]
    near = [plain[0] + " " + sentence(draw, 1) for _ in range(6)]
    odd = [None, "", " \n\t ", "x", "x", "it's  \n\n two words\r\n", "\x1c\x85 1,234.5 \U0001f600 ' 'l", "a" * 3_000, "long " * 2_000, "no\x00space" * 400]
    return plain + near + plain[:5] + odd


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Has null sources, null ids, a repeated row and columns named like those the operators make."""
    rows = [(i, t, "en", [None, "b", "a", "a", "a", "é"][i % 6], 0, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "some words of a document without an id", "en", "b", 0, "x", "y", "z")]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
