"""Document fingerprints from spot signatures.

A spot is a very common word (an anchor) with the content words that follow it.
Chains like these are frequent in running prose and rare in menus and notices, and
an edit changes only the spots around it.  A fingerprint is the set of a text's
spot hashes, written as a string; its likeness to another is the Jaccard
similarity of both sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.hashing import IS_PUNCTUATION, ByteHash, column_bytes, mix, slices, word_bounds
from triagekit.llm.quality_rules import STOP_WORDS

ANCHORS = "the is was that le est les que der ist das und el es los en".split()
CHAIN = 2
GAP = 64


def _word_hashes(words: list[str]) -> np.ndarray:
    data, offsets = column_bytes(pa.array(words))
    return np.sort(ByteHash(data, fold_case=True).of(offsets[:-1], offsets[1:]))


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def spot_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct spot hashes (32 bits) of each text.

    The first word always is an anchor, and so is every word after ``GAP`` words
    without one, so lists and unknown languages get spots as well.
    """
    data, offsets = column_bytes(texts)
    starts, ends, first = word_bounds(data, offsets, IS_PUNCTUATION)
    words = ByteHash(data, fold_case=True).of(starts, ends)
    n = np.arange(len(words))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    anchor = _member(words, _word_hashes(ANCHORS))
    anchor[first[:-1][np.diff(first) > 0]] = True
    last = np.maximum.accumulate(np.where(anchor, n, 0)) if len(n) else n
    at = np.flatnonzero(anchor | (n - last > GAP))
    content = np.flatnonzero(~_member(words, _word_hashes(STOP_WORDS)))
    nxt = np.searchsorted(content, at, side="right")
    spots = mix(words[at])
    for k in range(CHAIN):
        place = content[np.minimum(nxt + k, len(content) - 1)] if len(content) else np.zeros(len(at), np.int64)
        inside = (nxt + k < len(content)) & (text[place] == text[at]) if len(at) else np.zeros(0, bool)
        spots = mix(spots * np.uint64(3) + np.where(inside, words[place], np.uint64(k)))
    spots = (spots >> np.uint64(32)).astype(np.uint32)
    cuts = np.searchsorted(text[at], np.arange(len(first)))
    return [np.unique(spots[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def as_text(spots: np.ndarray) -> str:
    return spots.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 without a comparison if their lengths rule out ``least``."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprinted(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text.  Equal texts have equal ones; null and wordless texts an empty one."""

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = slices([pa.RecordBatch.from_arrays([column], ["text"])], "text")
            yield pa.array([as_text(s) for p in parts for s in spot_sets(p.column("text"))], pa.string())

    return docs.withColumn(into, F.arrow_udf(sign, "string")(F.col(text)))


def similar_fingerprints(prints: DataFrame, doc_id: str, fingerprint: str, least: float = 0.8) -> DataFrame:
    """Pairs ``(a, b, likeness)`` of different fingerprints with at least this likeness, and ``a < b``.

    Each stands for all documents that share it, by the smallest id.  Fingerprints are
    partitioned by set length: a match has a length in the same band or the next.  Only
    the rarest spots of each, as many as a match must share one of, are joined.
    """
    size = F.length(fingerprint) / 8
    sets = prints.where(F.length(fingerprint) > 0).groupBy(fingerprint).agg(F.min(doc_id).alias("id"))
    sets = sets.select("id", F.expr(f"transform(sequence(0, length(`{fingerprint}`) div 8 - 1), i -> substr(`{fingerprint}`, int(i * 8 + 1), 8))").alias("spots"), size.alias("size"))
    band = F.floor(F.log(F.col("size")) / F.lit(-np.log(least)))
    spots = sets.select("id", "size", F.explode("spots").alias("spot"))
    rare = spots.groupBy("spot").agg(F.count("*").alias("docs"))
    ranked = spots.join(rare, "spot").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("docs", "spot"))).alias("spots"))
    prefix = F.slice("spots", 1, (F.col("size") - F.ceil(F.col("size") * least) + 1).cast("int"))
    keys = ranked.select("id", "size", band.alias("band"), F.explode(prefix).alias("key")).select("id", "size", "band", "key.spot")
    left = keys.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "spot", F.explode(F.array("band", F.col("band") + 1, F.col("band") - 1)).alias("band"))
    right = keys.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "spot", "band")
    pairs = left.join(right, ["spot", "band"]).where((F.col("a") < F.col("b")) & (F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b")))
    full = sets.select("id", "spots")
    both = pairs.select("a", "b").distinct().join(full.toDF("a", "spots_a"), "a").join(full.toDF("b", "spots_b"), "b")
    score = F.size(F.array_intersect("spots_a", "spots_b")) / F.size(F.array_union("spots_a", "spots_b"))
    return both.select("a", "b", score.alias("likeness")).where(F.col("likeness") >= least)


def with_next(docs: DataFrame, doc_id: str, columns: list[str], parts: int | None = None) -> DataFrame:
    """``doc_id``, the text columns named, and as ``next_<name>`` those of the document with the next larger id.

    The last document gets the first one's.  Documents go to ranges of ids, each sorted
    on its own, and every range also gets the first document of the range after it.
    Null texts count as empty; null ids come first.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("__id"), *(F.coalesce(c, F.lit("")).alias(c) for c in columns))
    cuts = sorted(set(rows.approxQuantile("__id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []

    def ranged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array(np.searchsorted(cuts, ids.to_numpy(), side="right"), pa.int32())

    part = F.arrow_udf(ranged, "int")
    firsts = sorted((r.part, r.least) for r in rows.groupBy(part("__id").alias("part")).agg(F.min("__id").alias("least")).collect())
    # One entry for each range: where its first document is needed as well.
    guests = [(least, firsts[i - 1][0]) for i, (_, least) in enumerate(firsts)]
    heads = F.broadcast(spark.createDataFrame(guests, "__id long, __part int"))
    copies = rows.join(heads, "__id").withColumn("__guest", F.lit(True))
    placed = rows.withColumn("__part", part("__id")).withColumn("__guest", F.lit(False)).unionByName(copies)
    placed = placed.repartition(parts, "__part").sortWithinPartitions("__part", "__guest", "__id", *columns)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for piece in slices([batch], columns[0]):
                rows = pa.Table.from_batches([piece] if held is None else [held, piece])
                this, following = rows.slice(0, rows.num_rows - 1), rows.slice(1)
                held = piece.slice(piece.num_rows - 1)
                own = pc.invert(this.column("__guest"))
                out = {"__id": this.column("__id")} | {c: this.column(c) for c in columns} | {f"next_{c}": following.column(c) for c in columns}
                yield from pa.table(out).filter(own).to_batches()

    texts = ", ".join(f"`{p}{c}` string" for p in ("", "next_") for c in columns)
    out = placed.mapInArrow(pair, f"__id long, {texts}")
    return out.select(F.nullif("__id", F.lit(-(2**63))).alias("doc_id"), *out.columns[1:])


def with_likeness(prints: DataFrame, left: str, right: str, into: str) -> DataFrame:
    """``prints`` with the likeness of two fingerprint columns."""

    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        spots = lambda x: np.frombuffer(bytes.fromhex(x.as_py() or ""), ">u4")
        for a, b in batches:
            yield pa.array([likeness(spots(x), spots(y)) for x, y in zip(a, b)], pa.float64())

    return prints.withColumn(into, F.arrow_udf(compare, "double")(left, right))
