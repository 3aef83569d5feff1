"""Encoding and decoding of whole texts with a byte-level byte-pair vocabulary.

Spark splits the texts into words by the vocabulary's pattern; merges never cross a
word.  Each task then takes the distinct words of a slice of documents, turns them into
byte arrays and folds the ranked merges over all of them together: in every round
each word makes its merge of the lowest rank, the leftmost of equal ones.  The ids
join the texts again by word position.  To decode, a literal table gives the bytes of
every id, and Spark joins them.  No document leaves its task, so nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.hashing import column_bytes
from triagekit.llm.word_tokens import gather, joined_by_id

# Contractions, letters, digits and other signs, each with one space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_WORDS = 2_000_000
LONG_WORD = 256
NO_MERGE = np.int64(2**62)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: lines of a piece in base 64 and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Merges:
    """What each two pieces make, by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._base = np.int64(max(ranks.values()) + 1)
        found = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    found[left * int(self._base) + right] = rank
        self._pairs = np.array(sorted(found), np.int64)
        self._made = np.array([found[k] for k in self._pairs.tolist()] or [NO_MERGE], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or ``NO_MERGE``."""
        keys = left * self._base + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._made) - 1)
        return np.where(self._pairs[at] == keys, self._made[at], NO_MERGE) if len(self._pairs) else np.full(len(keys), NO_MERGE)


def _fold_long(pieces: np.ndarray, merges: Merges) -> np.ndarray:
    """The pieces of one word after all merges.

    Equal pairs are merged together, so that a long word takes a round for each different
    merge.  Only the first is, if the others might have to wait: when two different pairs make
    the same piece, or when the merge allows one of a lower rank.
    """
    while len(pieces) > 1:
        made = merges.of(pieces[:-1], pieces[1:])
        best = made.min()
        if best == NO_MERGE:
            break
        hits = np.flatnonzero(made == best)
        left, right = pieces[hits[0]], pieces[hits[0] + 1]
        if left == right:
            run = np.concatenate([[0], np.cumsum(np.diff(hits) > 1)])
            hits = hits[(np.arange(len(hits)) - np.searchsorted(run, run)) % 2 == 0]
        for chosen in (hits, hits[:1]):
            after = pieces.copy()
            after[chosen] = best
            after = np.delete(after, chosen + 1)
            inner = merges.of(np.array([best]), np.array([left]))[0]
            fresh = min(merges.of(after[:-1], after[1:]).min(initial=NO_MERGE), inner)
            if fresh >= best and (pieces[chosen] == left).all():
                break
        pieces = after
    return pieces


def fold_words(words: pa.Array, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and where each word's begin.  No word may be empty."""
    data, first = column_bytes(words)
    pieces, number = merges.bytes[data], np.repeat(np.arange(len(words)), np.diff(first))
    done_pieces, done_numbers = [], []
    for k in np.flatnonzero(np.diff(first) > LONG_WORD):
        done_pieces.append(_fold_long(pieces[first[k] : first[k + 1]], merges))
        done_numbers.append(np.full(len(done_pieces[-1]), k))
    short = (np.diff(first) <= LONG_WORD)[number]
    pieces, number = pieces[short], number[short]
    made = np.full(len(pieces), NO_MERGE)
    inside = np.flatnonzero(number[:-1] == number[1:])
    made[inside] = merges.of(pieces[inside], pieces[inside + 1])
    while len(pieces):
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        best = np.repeat(np.minimum.reduceat(made, starts), np.diff(starts, append=len(pieces)))
        ended = best == NO_MERGE
        done_pieces.append(pieces[ended])
        done_numbers.append(number[ended])
        hits = np.flatnonzero((made == best) & ~ended)
        hits = hits[np.diff(number[hits], prepend=-1) > 0]
        pieces[hits] = best[hits]
        left = ~ended
        left[hits + 1] = False
        moved = np.cumsum(left) - 1
        pieces, number, made, hits = pieces[left], number[left], made[left], moved[hits]
        changed = np.concatenate([hits[hits > 0] - 1, hits])
        pair = changed[changed + 1 < len(pieces)]
        made[changed] = NO_MERGE
        pair = pair[number[pair] == number[pair + 1]]
        made[pair] = merges.of(pieces[pair], pieces[pair + 1])
    ids, numbers = np.concatenate([*done_pieces, np.zeros(0, np.int64)]), np.concatenate([*done_numbers, np.zeros(0, np.int64)])
    order = np.argsort(numbers, kind="stable")
    return ids[order], np.searchsorted(numbers[order], np.arange(len(words) + 1))


def split_words(text: Column) -> Column:
    """The words of a text, white space included; together they are the whole text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("(?U)" + SPLIT_PATTERN), F.lit(0))


def encoded(docs: DataFrame, ranks: Mapping[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text, special tokens spelt out in it being ordinary text.

    Null and empty texts have no ids.  Repeated rows stay; a column named ``into`` is replaced.
    """
    merges = Merges(ranks)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            first, out, start = column.offsets.to_numpy(), [], 0
            while start < len(column):
                stop = max(start + 1, int(np.searchsorted(first, first[start] + SLICE_WORDS, side="right")) - 1)
                table = column.values.slice(first[start], first[stop] - first[start]).dictionary_encode()
                ids, begins = gather(*fold_words(table.dictionary, merges), table.indices.to_numpy())
                begins = begins[first[start : stop + 1] - first[start]]
                out.append(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids, pa.int32())))
                start = stop
            yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(into, F.arrow_udf(encode, "array<int>")(split_words(F.col(text))))


def decoded(docs: DataFrame, ranks: Mapping[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that its token ids stand for; none for a null list.  An unknown id is an error."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    return docs.withColumn(into, F.unhex(joined_by_id(F.col(ids), pieces)))
