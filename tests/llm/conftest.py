"""Small invented documents with the odd cases that every operator must take."""

import random

import pytest

from tillpoint.session import let_workers_import

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, hash string, id string, n int"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    words = ["".join(r.choice(["ba", "to", "ri", "me", "su", "lo", "ne", "ka"]) for _ in range(r.randint(1, 4))) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 9]) for i in range(0, n, 9)) + "."


@pytest.fixture(scope="session")
def documents(spark):
    """Nulls in every column, empty, blank and very long texts, copies, and columns named like internal ones."""
    let_workers_import(spark)
    shared = prose(99, 80)
    texts = [None, "", " \n\t ", "one", "Two words", prose(1, 60), prose(1, 60), prose(2, 300), prose(2, 300) + " again", prose(3, 9000),
             prose(4, 90) + "\n" + shared + "\n" + prose(5, 70), prose(6, 80) + "\n" + shared + "\n" + prose(7, 60), "é ß İ <|endoftext|> don't 3.14!!",
             "| a | b\n| a | b\n\n| a | b"] + [prose(s, 120) for s in range(20, 60)]
    rows = [(i, t, None if i == 7 else "en", None if i == 8 else f"s{i % 3}", None, "h", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """``documents`` with rows repeated and ids missing."""
    return documents.union(documents.where("doc_id in (3, 5, 10)")).union(documents.where("doc_id in (4, 9)").selectExpr("null", *documents.columns[1:]))
