import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def odd_rows() -> list[tuple]:
    """Made-up texts: null, empty, blank, repeated, very long, and columns whose names clash with the operators' own."""
    long = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))
    texts = [None, "", " \n\t", "One", "one ", "the cat sat on the mat and the cat sat on it", long, long + " end", "a\nb\n\nc"]
    return [(i, t, "en", f"s{i % 2}", i, "x") for i, t in enumerate(texts)]


@pytest.fixture
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, "doc_id long, text string, lang string, source string, key long, cluster string")
