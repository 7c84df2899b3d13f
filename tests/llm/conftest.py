import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, first int, spans string"


def _documents():
    """Texts made up for the tests: shared passages, copies, odd spacing, nulls and empties."""
    rng = random.Random(7)
    vocabulary = [w for stem in ("river", "Stone", "café", "über", "l'eau", "x1", "—", "日本", "ok.")
                  for w in (stem, stem + "s", stem.upper())] + [f"w{i}" for i in range(400)]
    spaces = [" ", " ", " ", "\n", "  ", "\t", "\r\n", " "]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice(spaces) for _ in range(n))

    passages = [prose(n) for n in (12, 20, 25, 70, 90)]
    texts = [None, "", " \n ", "one", "a " * 300, "ab" * 900, None]
    for i in range(90):
        parts = [prose(rng.randrange(1, 60)) for _ in range(rng.randrange(1, 4))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(passages))
        if i % 11 == 0:
            parts += [passages[3], passages[3]]
        texts.append("".join(parts))
    texts += texts[10:14] + [texts[20]] * 5
    for text in texts[30:45]:  # near copies: one word changed
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts.append(" ".join(texts[7:40]))
    ids = rng.sample(range(-5, 10_000), len(texts))
    return list(zip(ids, texts))


@pytest.fixture(scope="session")
def document_rows():
    return _documents()


@pytest.fixture(scope="session")
def documents(spark, document_rows):
    """The rows as a table with extra columns whose names operators use themselves."""
    rows = [(i, t, "en", None, 1, "x") for i, t in document_rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
