"""Small document tables with odd rows, invented for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, n_lines string, score string"


def invented_texts(count: int = 120, seed: int = 3) -> list[tuple[int, str | None]]:
    """Made-up documents: shared lines and passages, edited and exact copies, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 8))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    notice = "This line stands in many documents, with SOME capitals É."
    out: list[tuple[int, str | None]] = []
    for i in range(count):
        words = rng.choices(vocabulary, k=rng.randint(5, 200))
        if i % 4 == 1 and out[-1][1]:
            words = out[-1][1].split(" ")
            words[rng.randrange(len(words))] = "edited"
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), passage)
        text = " ".join(words)
        if i % 3 == 0:
            text += "\n" + rng.choice(["", " ", "\t"]) + rng.choice([notice, notice.upper().replace("É", "é")]) + "\r"
        out.append((i * 7 % 1009, text))
    odd = [None, "", "   ", "\n\n", "\n", "one", "two words", "<|endoftext|> a", "x" * 3000, "é " * 3000, out[5][1], out[5][1]]
    return out + [(2000 + i, t) for i, t in enumerate(odd)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    return {i: t or "" for i, t in invented_texts()}


@pytest.fixture(scope="session")
def docs(spark):
    """The documents, with further columns named like results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in invented_texts()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def loose_docs(spark):
    """Rows without an id, and rows that repeat one."""
    return spark.createDataFrame([(None, "a b c", "", ""), (None, None, "", ""), (1, "a b c", "", ""),
                                  (1, "a b c", "", ""), (2, "a b c", "", "")], SCHEMA)
