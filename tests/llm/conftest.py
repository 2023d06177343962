"""Documents with the oddities that every operator must stand."""

import pytest

ODD_SCHEMA = "doc_id long, text string, score double, digest string, _row long, n_words long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, null and repeated ids, and columns named like results."""
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (4, "three"), (None, "four five"), (None, None), (5, "word " * 30_000), (6, "é" * 5000), (7, "a\x00b ß 日本 😀")]
    return spark.createDataFrame([(i, t, 1.0, "x", 2, 3) for i, t in texts], ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
