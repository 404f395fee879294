from __future__ import annotations

import pytest
from invented import sentence

COLUMNS = ("doc_id long, text string, lang string, row string, score double, component_id long, "
           "spans string, piece_ids string, words int, label string, ids int, form string, tie int")


@pytest.fixture()
def odd_documents(spark):
    """NULLs, empty and long texts, repeated rows and ids, and columns named like results."""
    long = sentence(1, 20_000)
    texts = [
        (1, sentence(2, 60)), (2, None), (3, ""), (4, " \t\n "), (5, long), (6, sentence(2, 60)),
        (7, sentence(2, 30) + " é▁ß\x00 " + sentence(3, 30)), (None, sentence(4, 40)),
        (None, sentence(4, 40)), (8, sentence(5, 50)), (8, sentence(5, 50)), (8, sentence(6, 50)),
        (9, "ba " * 300), (10, "x"), (11, "𝄞" * 60 + sentence(7, 5)), (12, "𝄞" * 60 + sentence(8, 5)),
    ]
    return spark.createDataFrame(
        [(i, t, None, "r", 0.5, 7, "s", "p", 3, "l", 4, "f", 5) for i, t in texts], COLUMNS).repartition(3)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
