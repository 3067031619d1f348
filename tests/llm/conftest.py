"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, kept string, slot string, line string"


def corpus(seed: int = 3, rows: int = 160) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, repeated lines and odd values."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéößñ漢") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    lines = [" ".join(rng.choices(words, k=rng.randint(3, 20))).capitalize() + "." for _ in range(30)]
    texts: list[str | None] = [None, "", " ", "\n\n", "x", "X", "\0\0" * 90, "\0" * 300, "ab" * 400, "ba" * 400, "  two  spaces \t here     x\r\n",
                               "it's 12½ ²x they'll <|endoftext|> #$% 🙂🙂", "word " * 3000]
    while len(texts) < rows:
        kind = rng.random()
        old = rng.choice(texts) or ""
        if kind < 0.2:
            texts.append(old.swapcase() if kind < 0.05 else old)
        elif kind < 0.4:
            cut = rng.randrange(len(old) + 1)
            texts.append(old[:cut] + rng.choice(words) + old[cut:])
        elif kind < 0.5:
            texts.append(old[len(old) // 3:][:400] + " " + old[:300])
        else:
            texts.append("\n".join(
                rng.choice(lines) if rng.random() < 0.3 else " ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(rng.randint(1, 6))))
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    order = list(enumerate(corpus()))
    random.Random(1).shuffle(order)
    return {7 * i - 20: t for i, t in order}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with null and skewed columns, some of them named like columns that jobs use."""
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 3 else "de", None if i % 11 == 0 else f"s{min(i % 40, 15)}",
             len(t or ""), 1, "a", None, "b") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
