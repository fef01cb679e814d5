import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, name string, key string, size int"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    rng = random.Random(11)
    texts = [words(rng, rng.randint(1, 160)) for _ in range(60)]
    base = words(rng, 90).split()
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = words(rng, 1)
        texts.append(" ".join(copy))
    passage = words(rng, 30)
    texts += [f"{words(rng, 20)} {passage}\n{words(rng, 15)}" for _ in range(8)]
    texts += [texts[3].replace(" ", "  \n"), texts[3], None, None, "", " \t\n", "one", "One", "...", "é ñ 漢字 🙂 ok",
              words(rng, 9000), f" {texts[5]} "]
    order = list(range(len(texts)))
    rng.shuffle(order)
    out = [(i, texts[k], None if k % 17 == 0 else "en", None if k % 13 == 0 else f"s{k % 4}", 0, "d", "n", "k", 7)
           for i, k in enumerate(order)]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
