"""Nearest labelled examples against a full cosine, copies, and calibration on held-out rows; all texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm import toxicity

RUDE = ["grobble", "snark", "blight", "wretch"]  # invented stand-ins for abusive words


def _rows(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Texts in which every rude word makes a toxic label likelier, never certain."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(30)]
        rude = rng.choice([0, 0, 0, 1, 2, 3])
        words[:rude] = rng.choices(RUDE, k=rude)
        rows.append((i, " ".join(words), int(rng.random() < (0.03, 0.3, 0.7, 0.95)[rude])))
    return rows


@pytest.fixture(scope="module")
def index(spark):
    return toxicity.fit_examples(spark.createDataFrame(_rows(1500, 1), "doc_id long, text string, toxic int"))


def test_neighbours_equal_a_full_cosine(index):
    dense = np.zeros((len(index.ids), len(index.terms)))
    for term in range(len(index.terms)):
        part = slice(index.cuts[term, 0], index.cuts[term, -1])
        dense[index.example[part], term] = index.weight[part]
    assert len(index.terms) >= len(RUDE)
    rng = np.random.default_rng(3)
    for _ in range(60):
        terms = np.sort(rng.choice(len(index.terms), rng.integers(1, len(RUDE)), replace=False))
        at, weights = index.vector(index.terms[terms], rng.integers(1, 4, len(terms)))
        found, cosine = index.nearest(at, weights, 25)
        full = dense[:, at] @ weights
        best = np.lexsort((np.arange(len(full)), -np.round(full, 9)))[:25]
        assert found.tolist() == best[full[best] > 0].tolist()
        assert np.allclose(cosine, full[found])


def test_scores_are_calibrated_on_held_out_rows(spark, index):
    docs = spark.createDataFrame(_rows(3000, 2), "doc_id long, text string, toxic int")
    found = toxicity.scored(docs, index).select(F.col("toxicity.score").alias("score"), "toxic").toPandas()
    groups = found.groupby((found.score * 4).astype(int).clip(upper=3))
    for _, g in groups:
        if len(g) >= 100:
            assert abs(g.score.mean() - g.toxic.mean()) < 0.12
    assert (groups.size() >= 100).sum() >= 3


def test_a_copy_finds_its_example_without_any_known_term(spark):
    rows = _rows(400, 4) + [(9000, "plain words that no rule knows", 1), (9001, None, 0), (9002, " ", 1), (9003, "x " * 400_000, 0)]
    index = toxicity.fit_examples(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = [(1, "plain words that no rule knows", "old"), (2, "plain words that no rule knew", "old"), (3, None, "old"), (4, "", None), (5, "x " * 400_000, None)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, toxicity string")
    found = {r.doc_id: r.toxicity for r in toxicity.scored(docs, index).collect()}
    assert found[1].score > 0.9 and found[1].evidence[0].doc_id == 9000
    assert found[2].score < 0.5 and found[3] == found[4] and not found[3].evidence
    assert found[5].evidence[0].doc_id == 9003 and found[5].score < 0.1
