"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents becomes an inverted index of TF-IDF weights
over the terms whose use differs most between the two labels.  Postings lie in
blocks of examples with the largest weight of each, which bounds what any example of
a block can reach, so the exact nearest ones are found without scoring all.  They
vote, nearer ones with more weight.

Over all terms the nearest examples share a topic, not a tone, so the cosine keeps to
terms that tell the labels apart.  An example with the very same text is always among
the nearest, whatever its terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.hashing import IS_PUNCTUATION, ByteHash, column_bytes, slices, word_bounds

MAX_EXAMPLES = 20_000
MAX_TERMS = 4_096
LEAST_Z = 5.0
NEIGHBOURS = 25
BLOCK = 64
FIRST_BLOCKS = 128  # searched at once; each further step takes twice as many
PRIOR_WEIGHT = 1.0


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text and distinct term: text number, term hash, count; sorted by both."""
    data, offsets = column_bytes(texts)
    starts, ends, first = word_bounds(data, offsets, IS_PUNCTUATION)
    terms = ByteHash(data, fold_case=True).of(starts, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], terms[at], np.diff(np.append(at, len(terms)))


def text_digests(texts: pa.Array) -> list[bytes | None]:
    """A digest of each text; None for texts without any character but white space."""
    return [hashlib.blake2b(t.encode(), digest_size=12).digest() if t and not t.isspace() else None for t in texts.to_pylist()]


def known_counts(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text that are among ``known`` (sorted) and their counts, and where each text's begin."""
    text_no, terms, counts = term_counts(texts)
    hit = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms if len(known) else np.zeros(len(terms), bool)
    return terms[hit], counts[hit], np.searchsorted(text_no[hit], np.arange(len(texts) + 1))


@dataclass
class ExampleIndex:
    """Inverted index with block maxima over the unit vectors of labelled examples."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    base: float
    cuts: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    most: np.ndarray
    same: dict[bytes, list[int]] = field(default_factory=dict)  # examples by the digest of their text

    def with_same_text(self, digest: bytes | None, found: np.ndarray, cosine: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, led by those whose text is the same."""
        same = np.array(self.same.get(digest, [])[:k], np.int64)
        other = ~np.isin(found, same)
        return np.append(same, found[other])[:k], np.append(np.ones(len(same)), cosine[other])[:k]

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text by number, and their unit-length TF-IDF weights."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        weight = (1 + np.log(counts[known])) * self.idf[place[known]]
        return place[known], weight / max(float(np.sqrt((weight**2).sum())), 1e-12)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine above 0 (ties: first in the index), and those cosines."""
        bound = weights @ self.most[terms]
        found, score, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        blocks = np.argsort(-bound, kind="stable")
        blocks = blocks[bound[blocks] > 0]
        at, step = 0, FIRST_BLOCKS
        while at < len(blocks):
            group = blocks[at : at + step]
            if len(found) == k:
                group = group[bound[group] >= least - 1e-9]
                if not len(group):
                    break
            # Postings of all these terms in all these blocks, term by term.
            starts, ends = self.cuts[np.ix_(terms, group)].ravel(), self.cuts[np.ix_(terms, group + 1)].ravel()
            sizes = ends - starts
            part = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            place = np.repeat(np.tile(np.arange(len(group)), len(terms)), sizes) * BLOCK + self.example[part] % BLOCK
            sums = np.bincount(place, np.repeat(np.repeat(weights, len(group)), sizes) * self.weight[part], len(group) * BLOCK)
            hit = np.flatnonzero(sums > 0)
            found, score = np.append(found, group[hit // BLOCK] * BLOCK + hit % BLOCK), np.append(score, sums[hit])
            best = np.lexsort((found, -np.round(score, 9)))[:k]
            found, score = found[best], score[best]
            least = score[-1] if len(found) else 0.0
            at, step = at + step, step * 2
        return found, score

    def score(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Share of toxic neighbours, weighted by nearness and drawn towards texts without any known term."""
        weight = 1 / (1.05 - np.minimum(cosine, 1.0))
        return float((weight @ self.toxic[found] + PRIOR_WEIGHT * self.base) / (weight.sum() + PRIOR_WEIGHT))


def _build(terms: np.ndarray, idf: np.ndarray, rows: list[tuple[int, int, list[int], list[int], bytes | None]]) -> ExampleIndex:
    rows = sorted(rows, key=lambda r: r[:2])
    ids, toxic = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float)
    index = ExampleIndex(terms, idf, ids, toxic, 0.0, *(np.zeros(0),) * 4)
    vectors = [index.vector(np.array(r[2], np.int64).view(np.uint64), np.array(r[3], np.int64)) for r in rows]
    for i, r in enumerate(rows):
        if r[4] is not None:
            index.same.setdefault(bytes(r[4]), []).append(i)
    blank = np.array([not len(v[0]) for v in vectors], bool)
    index.base = float((toxic[blank].sum() + toxic.mean()) / (blank.sum() + 1)) if len(rows) else 0.0
    term = np.concatenate([np.zeros(0, np.int64), *(v[0] for v in vectors)])
    example = np.repeat(np.arange(len(rows)), [len(v[0]) for v in vectors])
    weight = np.concatenate([np.zeros(0), *(v[1] for v in vectors)])
    order = np.lexsort((example, term))
    term, index.example, index.weight = term[order], example[order], weight[order]
    blocks = -(-len(rows) // BLOCK)
    place = term * (blocks + 1) + index.example // BLOCK
    index.cuts = np.searchsorted(place, np.arange(len(terms))[:, None] * (blocks + 1) + np.arange(blocks + 1))
    index.most = np.zeros((len(terms), blocks))
    np.maximum.at(index.most, (term, index.example // BLOCK), index.weight)
    return index


def fit_examples(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index at most ``max_examples`` labelled documents, a fixed sample by id hash.

    Only term statistics (``MAX_TERMS`` at most) and the sample's sparse vectors over
    those terms reach the driver.
    """
    rows = labelled.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    rows = rows.where("toxic is not null and id is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            text_no, terms, counts = term_counts(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(text_no)), part.column("toxic").take(pa.array(text_no)), pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())],
                names=["id", "toxic", "term", "n"],
            )

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    # A limit leaves one partition; its texts are read by all tasks again.
    sample = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
    sample.persist()
    try:
        total = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        bad, fine = total.get(1, 0), total.get(0, 0)
        counted = sample.mapInArrow(count, "id long, toxic int, term long, n long")
        use = counted.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("docs"))
        share = F.col("docs") / max(bad + fine, 1)
        gap = F.col("bad") / max(bad, 1) - (F.col("docs") - F.col("bad")) / max(fine, 1)
        spread = F.sqrt(share * (1 - share) * (1 / max(bad, 1) + 1 / max(fine, 1)))
        chosen = use.withColumn("z", F.abs(gap) / F.greatest(spread, F.lit(1e-9))).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "term").limit(MAX_TERMS).collect()
        chosen = sorted((int(r.term) % 2**64, r.docs) for r in chosen)
        terms = np.array([t for t, _ in chosen], np.uint64)
        idf = np.array([np.log((bad + fine + 1) / (n + 1)) + 1 for _, n in chosen])

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                found, counts, first = known_counts(part.column("text"), terms)
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, pa.int64())) for x in (found.view(np.int64), counts)]
                digests = pa.array(text_digests(part.column("text")), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("toxic"), *lists, digests], names=["id", "toxic", "terms", "counts", "digest"])

        kind = "id long, toxic int, terms array<long>, counts array<long>, digest binary"
        return _build(terms, idf, [tuple(r) for r in sample.mapInArrow(describe, kind).collect()])
    finally:
        sample.unpersist()


def scored(docs: DataFrame, index: ExampleIndex, text: str = "text", neighbours: int = NEIGHBOURS) -> DataFrame:
    """``docs`` with a struct ``toxicity``: ``score`` from 0 to 1, and as ``evidence`` up to five nearest examples.

    Texts without a known term, null and empty ones too, get the rate of toxic examples
    among such texts.  A column ``toxicity`` that ``docs`` already has is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, seen = shared.value, {}
        for column in batches:
            scores, evidence = [], []
            for part in slices([pa.RecordBatch.from_arrays([column], ["text"])], "text"):
                terms, counts, cuts = known_counts(part.column("text"), index.terms)
                for a, b, digest in zip(cuts[:-1], cuts[1:], text_digests(part.column("text"))):
                    key = (terms[a:b].tobytes(), counts[a:b].tobytes())
                    if key not in seen:
                        if len(seen) > 50_000:
                            seen.clear()
                        seen[key] = index.nearest(*index.vector(terms[a:b], counts[a:b]), neighbours) if b > a else (np.zeros(0, np.int64), np.zeros(0))
                    found, cosine = index.with_same_text(digest, *seen[key], neighbours)
                    scores.append(index.score(found, cosine))
                    evidence.append([{"doc_id": int(index.ids[i]), "cosine": float(c), "toxic": int(index.toxic[i])} for i, c in zip(found[:5], cosine)])
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["score", "evidence"])

    return docs.withColumn("toxicity", F.arrow_udf(judge, "score double, evidence array<struct<doc_id:long,cosine:double,toxic:int>>")(F.col(text)))
