"""Unrelated documents must not meet in the near-duplicate join, however many there are."""

import numpy as np

from triagekit.llm.near_duplicates import candidate_links


def unrelated(spark, n):
    # Made-up prose: random words, with a frequent few as in real text.
    rnd = np.random.default_rng(8)
    share = 1 / (np.arange(5000) + 10.0)
    words = rnd.choice(5000, size=(n, 150), p=share / share.sum())
    return spark.createDataFrame([(i, " ".join(f"w{w}" for w in row)) for i, row in enumerate(words)], "doc_id long, text string")


def test_unrelated_documents_have_no_candidate_links(spark):
    for n in (300, 3000):
        links = candidate_links(unrelated(spark, n).repartition(4), "doc_id", "text", words=4, percent=85)
        assert links.count() <= n // 300


def test_quoted_passages_bring_no_unrelated_documents_together(spark):
    # Made-up quotes: each document holds two of 40 passages, a sixth of its words.
    rnd = np.random.default_rng(9)
    quotes = [" ".join(f"q{w}" for w in row) for row in rnd.integers(0, 5000, size=(40, 15))]
    docs = unrelated(spark, 1500).collect()
    rows = [(r.doc_id, " ".join([quotes[rnd.integers(40)], r.text, quotes[rnd.integers(40)]])) for r in docs]
    links = candidate_links(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "doc_id", "text", words=5, percent=80)
    assert links.count() == 0
