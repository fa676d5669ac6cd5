"""Small document tables, invented for these tests, with odd rows among them."""

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"


@pytest.fixture()
def documents(spark):
    """Builds a table from (doc_id, text); two extra columns clash with results' names."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", None, None, "x", "y") for i, t in rows], DOCUMENT).repartition(3)

    return build


@pytest.fixture()
def odd_rows():
    """Null, empty, blank, repeated and very long texts."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "It's 12 o'clock,  isn't it?\n\n'tis"), (4, "It's 12 o'clock,  isn't it?\n\n'tis"),
            (5, "naïve 中文 👍  x" * 40), (6, "ab" * 60_000), (None, "no id"), (7, "▁ a<|endoftext|>b <s>")]
