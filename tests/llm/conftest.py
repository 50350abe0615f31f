import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: fresh ones, exact and near copies, shared passages, odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    fresh = lambda n: " ".join(word() + rng.choice(["", "", "", ".", "\n"]) for _ in range(n))
    passage = "\n".join(fresh(12).replace("\n", " ") for _ in range(8))
    rows: list[str | None] = [fresh(rng.randint(1, 200)) for _ in range(30)]
    rows += [rows[0], rows[0], rows[1], *[f"{fresh(9)}\n{passage}\n{fresh(9)}" for _ in range(6)]]
    for k in range(5, 10):
        words = rows[k].split(" ")
        words[len(words) // 2] = "changed"
        rows.append(" ".join(words))
    return rows + [None, "", "  \n ", "one", "one", "Two  Words", "two words", "a" * 500, "a" * 700, "x\n" * 300]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 5 else None, f"s{k % 3}" if k % 7 else None, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("false")
