"""Small document tables, odd rows included, shared by the tests."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(start: int, words: int = 60) -> str:
    return " ".join(f"w{start + k}" for k in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and
    columns whose names operators use themselves."""
    rows = [
        (1, sentence(0), "en", "a", 1), (2, sentence(0), "en", "a", 1), (2, sentence(0), "en", "a", 1),
        (3, None, "en", "b", None), (4, "", None, None, 0), (5, " \n\t ", "de", "", 0),
        (None, sentence(500), "en", "a", 3), (6, "ä" * 50_000 + " " + sentence(900, 5_000), None, "b", 9),
        (7, "x", "fr", "b", 1)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "7 as row", "'r' as fingerprint", "'s' as size", "0 as spans", "1 as coded", "2 as measures", "3 as token_ids", "4 as host")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
