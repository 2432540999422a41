import random

import pytest

SCHEMA = "doc_id long, text string, digest string, component_id long"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared lines, blanks and one very long text."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(40)]
    for base in texts[:12]:
        parts = base.split()
        parts[pick.randrange(len(parts))] = "other"
        texts += [base, base.upper(), " ".join(parts)]
    shared = " ".join(pick.choices(words, k=15))
    texts += [f"{text}\n{shared}{end}" for text, end in zip(texts[20:30], ["", ".", "!?", "abc"] * 3)]
    return [*texts, None, "", " \n\t ", "É é", "x", " ".join(pick.choices(words, k=30_000))]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
