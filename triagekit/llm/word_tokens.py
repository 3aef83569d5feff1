"""Encoding and decoding of whole texts with a byte-pair tokenizer, by distinct words.

Merges never cross white space, so a text's ids are the ids of its words in a row.
Each task finds the distinct words of a block of documents, encodes those that its process
hasn't met yet, and joins the ids back to the texts by word position.  To decode, Spark
looks every id's piece up in a literal table.  No document leaves its task, so nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triagekit.llm.hashing import slices

BLOCK_BYTES = 1 << 21
WORDS_AT_ONCE = 2000
KEPT_WORDS = 500_000


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer without truncation or padding, read once in each process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and where each word's begin.

    Many words are encoded in one call, with a special token between them that none
    of them holds.
    """
    special = max(tokenizer.get_added_tokens_decoder().items(), default=None)
    mark, fence = (special[0], special[1].content) if special else (None, None)
    ids: list[np.ndarray] = []
    sizes = np.zeros(len(words) + 1, np.int64)
    plain = np.array([fence is not None and fence not in w for w in words], bool)
    for begin in range(0, len(words), WORDS_AT_ONCE):
        group = words[begin : begin + WORDS_AT_ONCE]
        if plain[begin : begin + len(group)].all():
            found = np.array(tokenizer.encode(fence.join(group), add_special_tokens=False).ids, np.int64)
            cuts = np.flatnonzero(found == mark)
            sizes[begin + 1 : begin + len(group) + 1] = np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1
            ids.append(found[found != mark])
        else:
            each = [tokenizer.encode(w, add_special_tokens=False).ids for w in group]
            sizes[begin + 1 : begin + len(group) + 1] = [len(x) for x in each]
            ids += [np.array(x, np.int64) for x in each]
    return np.concatenate(ids) if ids else np.zeros(0, np.int64), np.cumsum(sizes)


def gather(values: np.ndarray, first: np.ndarray, take: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``take`` in a row, and where each begins."""
    sizes = (first[1:] - first[:-1])[take]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(first[take] - begins[:-1], sizes) + np.arange(begins[-1])], begins


class WordTable:
    """Distinct words that a process has met, with their ids.

    It outlives blocks and tasks, so a word is seldom encoded twice.  When it grows beyond
    ``KEPT_WORDS``, only the words of the last block stay.
    """

    def __init__(self, tokenizer: str):
        self._model = load_tokenizer(tokenizer)
        self._words, self._ids, self._first = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and where each word's begin."""
        at = pc.index_in(words, value_set=self._words)
        fresh = words.filter(at.is_null())
        ids, first = encode_words(self._model, fresh.to_pylist())
        place = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        place[at.is_null().to_numpy(zero_copy_only=False)] = len(self._words) + np.arange(len(fresh))
        self._words = pa.concat_arrays([self._words, fresh])
        self._ids, self._first = np.concatenate([self._ids, ids]), np.concatenate([self._first, self._first[-1] + first[1:]])
        found = gather(self._ids, self._first, place)
        if len(self._words) > KEPT_WORDS:
            self._words, (self._ids, self._first) = words, found
        return found


@lru_cache(maxsize=1)
def word_table(tokenizer: str) -> WordTable:
    """The process's own table of words."""
    return WordTable(tokenizer)


def encoded(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text, as ``Tokenizer.encode`` gives them without added special tokens.

    ``tokenizer``: path of a tokenizers file whose pre-tokenizer drops white space and
    keeps words apart; every executor must find it.  Special tokens spelt out in a text
    get their ids, as in the library.  Null, empty and blank texts have no ids.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_table(tokenizer)
        for column in batches:
            out = []
            for part in slices([pa.RecordBatch.from_arrays([column], ["text"])], "text", BLOCK_BYTES):
                words = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
                table = words.flatten().filter(pc.not_equal(words.flatten(), "")).dictionary_encode()
                full = pc.not_equal(words.flatten(), "").to_numpy(zero_copy_only=False)
                before = np.concatenate([[0], np.cumsum(full)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
                ids, begins = gather(*known.ids_of(table.dictionary), table.indices.to_numpy())
                out.append(pa.ListArray.from_arrays(pa.array(begins[before], pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(into, F.arrow_udf(encode, "array<int>")(F.col(text)))


def pieces_of(tokenizer: str) -> list[str]:
    """The text piece of every id."""
    model = load_tokenizer(tokenizer)
    return [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]


def joined_by_id(ids: Column, table: list[str], between: str = "") -> Column:
    """The table's texts for all ids in a row; empty for a null list.  The table travels with the plan, so it must be small."""
    texts = F.from_json(F.lit(json.dumps(table)), "array<string>")
    return F.array_join(F.transform(F.coalesce(ids, F.array().cast("array<int>")), lambda i: F.element_at(texts, i + 1)), between)


def decoded(docs: DataFrame, tokenizer: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that its token ids stand for, special tokens included.

    For tokenizers without a decoder, whose pieces are joined by one space.  Null id
    lists give an empty text, an unknown id is an error.
    """
    return docs.withColumn(into, joined_by_id(F.col(ids), pieces_of(tokenizer), " "))


def id_bytes(ids: Column, largest: int) -> Column:
    """All ids up to ``largest`` as little-endian unsigned 32-bit integers in a row."""
    return F.unhex(joined_by_id(ids, [i.to_bytes(4, "little").hex() for i in range(largest + 1)]))
