"""Phrases whose words occur together more often than their parts suggest.

All frequent phrases of up to ``longest`` words are counted exactly.  A phrase is no more
frequent than any part of it, so words are counted first, then pairs of frequent
words, and then, length by length, phrases whose two shorter parts are frequent.  These passes
count hashes; only phrases whose hash is frequent are then counted by their words.  Between the
passes goes a bit table of fixed size: it may let an infrequent phrase through, to be counted for
nothing, but never stops a frequent one.

The phrase counts are then read as sorted streams.  Sorted by first part and by rest, they meet
the counts of these parts in merge joins; the same two orders bring each phrase
together with the phrases that extend it by one word on either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.components import stored
from triagekit.llm.hashing import ByteHash, column_bytes, mix, slices, word_bounds

SLICE_BYTES = 1 << 22
KEYS_AT_ONCE = 4_000_000
FILTER_BITS = 1 << 26
SALTS = 32

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[ord(" "), ord("\t")]] = True


class Words(NamedTuple):
    """The words of a slice of documents: texts, group and text hashes, and whether the next word follows in the same piece."""

    texts: pa.Array
    group: np.ndarray
    hashes: np.ndarray
    linked: np.ndarray


def _words(batch: pa.RecordBatch) -> Words:
    """Words of the columns ``text`` and ``group``; A-Z counts as a-z."""
    data, offsets = column_bytes(pc.ascii_lower(batch.column("text")))
    starts, ends, first = word_bounds(data, offsets, _ENDS_WORD)
    begins = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(begins), pa.py_buffer(data[~_ENDS_WORD[data]]))
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))
    piece = np.cumsum(_ENDS_PIECE[data])[starts]
    linked = np.zeros(len(starts), bool)
    linked[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    names, at = column_bytes(batch.column("group"))
    return Words(texts, row, mix(ByteHash(data).of(starts, ends) ^ mix(ByteHash(names).of(at[:-1], at[1:]))[row]), linked)


def _phrase_keys(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for the phrase of ``length`` words from each word on, and whether it lies within a piece; the last words have none."""
    keys, whole = words.hashes, np.ones(len(words.hashes), bool)
    for k in range(1, length):
        keys = mix(keys[:-1] * np.uint64(3) + words.hashes[k:])
        whole = whole[:-1] & words.linked[k - 1 : -1]
    return keys, whole


def _places(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the table that stand for each key."""
    return key & np.uint64(FILTER_BITS - 1), (key >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)


def _known(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    """True where a key may be in the table."""
    return np.logical_and(*[(table[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) == 1 for p in _places(key)])


def _bit_table(keys: DataFrame) -> Broadcast:
    """All keys as a bit table, on every executor.  Its size is fixed: 8 MB."""
    places = F.array(F.col("key"), F.shiftrightunsigned("key", 32))
    bits = keys.select(F.explode(places).alias("p")).select(F.col("p").bitwiseAND(FILTER_BITS - 1).alias("p"))
    word = F.shiftright("p", 6).alias("word")
    found = bits.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def _counted(keys: list[np.ndarray]) -> pa.RecordBatch:
    found, counts = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "count"])


def _exact_counts(words: Words, groups: pa.Array, length: int, starts: np.ndarray) -> pa.RecordBatch:
    """Counts of the phrases of ``length`` words that begin at ``starts``, told apart by their words, not by hashes."""
    table, names = words.texts.dictionary_encode(), pc.fill_null(groups, "").dictionary_encode()
    number, name = table.indices.to_numpy(), names.indices.to_numpy()[words.group]
    ids, example = name[starts].astype(np.int64), starts
    for k in range(length):
        _, first, ids = np.unique(ids * np.int64(len(table.dictionary) + 1) + number[starts + k], return_index=True, return_inverse=True)
        example = starts[first]
    parts = [table.dictionary.take(pa.array(number[example + k])) for k in range(length)]
    phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string())
    counts = np.bincount(ids, minlength=len(example))
    columns = [names.dictionary.take(pa.array(name[example])), phrase, pa.array(np.full(len(example), length), pa.int32()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["group", "phrase", "words", "count"])


def likely_phrases(texts: DataFrame, known_words: Broadcast, least: int, longest: int) -> Broadcast:
    """A bit table of all phrases of two words and more whose hashes occur at least ``least`` times."""

    def frequent_keys(length: int, shorter: Broadcast) -> DataFrame:
        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: list[np.ndarray] = []
            for batch in slices(batches, "text", SLICE_BYTES):
                words = _words(batch)
                fine = _known(shorter.value, _phrase_keys(words, length - 1)[0])
                keys, whole = _phrase_keys(words, length)
                waiting.append(keys[fine[:-1] & fine[1:] & whole])
                if sum(map(len, waiting)) > KEYS_AT_ONCE:
                    yield _counted(waiting)
                    waiting = []
            yield _counted(waiting)

        counts = texts.mapInArrow(count_keys, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
        return stored(counts.where(F.col("count") >= least).select("key"))[0]

    found, known = [], known_words
    for length in range(2, longest + 1):
        found.append(frequent_keys(length, known))
        known = _bit_table(found[-1])
    return _bit_table(reduce(DataFrame.union, found))


_PHRASE_COUNTS = "group string, phrase string, words int, count long"


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words with at least ``least`` occurrences, and the number of all words by group.

    ``texts`` has the columns ``text`` and ``group``, a string.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = _words(batch)
            yield _exact_counts(words, batch.column("group"), 1, np.arange(len(words.texts)))

    def word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(pa.RecordBatch.from_arrays([batch.column("phrase"), batch.column("group")], ["text", "group"]))
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes.view(np.int64))], ["key"])

    counts = texts.mapInArrow(count_words, _PHRASE_COUNTS).groupBy("group", "phrase", "words").agg(F.sum("count").alias("count"))
    counts, _ = stored(counts)
    totals = counts.groupBy("group").agg(F.sum("count").alias("total"))
    singles = counts.where(F.col("count") >= least)
    known_words = _bit_table(singles.select("phrase", "group").mapInArrow(word_keys, "key long"))

    likely = likely_phrases(texts, known_words, least, longest)

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = _words(batch)
            for length in range(2, longest + 1):
                keys, whole = _phrase_keys(words, length)
                yield _exact_counts(words, batch.column("group"), length, np.flatnonzero(whole & _known(likely.value, keys)))

    phrases = texts.mapInArrow(count_phrases, _PHRASE_COUNTS).groupBy("group", "phrase", "words").agg(F.sum("count").alias("count"))
    return singles.unionByName(phrases.where(F.col("count") >= least)), totals


def _joined(parts: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(parts, start, length), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text", group: str = "lang") -> DataFrame:
    """The best-scoring phrases of each group: ``group, rank, phrase, a, l, r, n, score``.

    Pieces end at ``.,;:!?`` and line breaks, words at blanks and tabs; A-Z counts as a-z.
    With ``a`` occurrences of a phrase, ``l`` and ``r`` of the two parts of a cut, and ``n`` words in its
    group, a cut scores ``1000 * a * n / (l * r)``, rounded down; a phrase has the score of its lowest cut,
    the first of equal ones.  Phrases that only occur within one longer phrase are left
    out.  Null texts have no words, a null group is ``und``, repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(group), F.lit("und")).alias("group"))
    found, totals = frequent_phrases(texts, least, longest)
    found, _ = stored(found)
    long = found.where("words > 1").withColumn("parts", F.split("phrase", " "))
    cuts = long.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "group", "phrase", F.col("count").alias("a"), "cut",
        _joined(F.col("parts"), 1, F.col("cut")).alias("first"), _joined(F.col("parts"), F.col("cut") + 1, F.col("words")).alias("rest"),
    )
    by_first = found.select("group", F.col("phrase").alias("first"), F.col("count").alias("l")).hint("merge")
    by_rest = found.select("group", F.col("phrase").alias("rest"), F.col("count").alias("r")).hint("merge")
    # The totals have one row for each group; Spark measures them before it chooses how to join.
    scored = cuts.join(by_first, ["group", "first"]).join(by_rest, ["group", "rest"]).join(totals, "group")
    whole = [F.col(c).cast("decimal(18,0)") for c in ("a", "total", "l", "r")]
    scored = scored.withColumn("up", (whole[0] * 1000).cast("decimal(20,0)") * whole[1]).withColumn("down", whole[2] * whole[3])
    scored = scored.withColumn("score", F.expr("up div down"))
    best = scored.groupBy("group", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    left = long.where("words > 2").select("group", _joined(F.col("parts"), 1, F.col("words") - 1).alias("phrase"), F.col("count").alias("a"))
    right = long.where("words > 2").select("group", _joined(F.col("parts"), 2, F.col("words")).alias("phrase"), F.col("count").alias("a"))
    kept = best.join(left.union(right).distinct().hint("merge"), ["group", "phrase", "a"], "left_anti")

    order = "score desc, a desc, phrase"
    rows = kept.select("group", "phrase", "a", "best.l", "best.r", "n", "best.score")
    # Only the best of each salt can be among the best of the group, so no task ranks a whole group.
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    rows = rows.withColumn("rank", F.expr(f"row_number() over (partition by group, salt order by {order})")).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.expr(f"row_number() over (partition by group order by {order})").cast("long")).where(F.col("rank") <= top)
    return rows.select(F.col("group").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")
