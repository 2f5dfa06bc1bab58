import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from made_up import prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, blanks, exact and near copies, and columns with awkward names."""
    base = prose(1, 300)
    near = base.replace("river", "brook", 1)
    shared = prose(2, 40)
    rows = [
        (1, base, "en", "a"), (2, base, "en", None), (3, near, None, "a"), (4, None, "en", "a"), (5, "", "de", "b"), (6, " \n\t ", "de", "b"),
        (7, "one two", "en", "b"), (8, "one two", "en", "b"), (9, "ONE two", "en", "c"), (10, prose(3, 80) + shared, "en", "c"), (11, shared + " é" * 30 + prose(4, 90), "en", "c"),
        (12, "é" * 60, "fr", "b"), (13, "x" + "é" * 60, "fr", "b"), (14, "a b c " * 70, "fr", "c"), (15, prose(5, 20_000), "en", "c"),
    ] + [(20 + i, prose(100 + i, 60 + i), "en", "a") for i in range(20)]
    return spark.createDataFrame([(*r, i, "k", "x") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, _kept long, copies string, size string").repartition(3)
