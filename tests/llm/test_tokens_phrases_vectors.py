"""Byte-level tokens, phrase mining and whitening against the library, brute force and numpy."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from triagekit.llm import byte_tokens, collocations, whitening


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return byte_tokens.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))


def library(ranks, pattern=byte_tokens.SPLIT_PATTERN):
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, ranks, odd_docs):
    # Made-up texts with contractions, many scripts, odd white space and control strings.
    more = ["It's  we'll go  now\r\n\r\n ", "日本語のテキスト 123４５ ½ x²", "<|endoftext|> 😀👩‍👩‍👧 a\x00b\x85c", "ÀÉ ß ﬁ"]
    extra = spark.createDataFrame([(100 + i, t, "x") for i, t in enumerate(more)], "doc_id long, text string, token_ids string")
    docs = odd_docs.select("doc_id", "text", F.lit("old").alias("token_ids")).union(extra)
    got = byte_tokens.decoded(byte_tokens.encoded(docs, ranks), ranks).collect()
    assert len(got) == docs.count()
    for row in got:
        assert row.token_ids == library(ranks).encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_tokens.encoded(docs.limit(0), ranks).count() == 0


def test_long_words_fold_like_the_library(ranks):
    rnd = random.Random(5)
    words = ["a" * 4000, " " * 3001 + "x", "=-" * 999, "".join(rnd.choice("ACGT") for _ in range(6000)), "é"]
    words += ["".join(rnd.choice("abn aé") for _ in range(rnd.choice([3, 300, 700]))) for _ in range(60)]
    ids, first = byte_tokens.fold_words(pa.array(words), byte_tokens.Merges(ranks))
    whole = library(ranks, "(?s).+")
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [whole.encode_ordinary(w) for w in words]


def count_phrases(rows, least, top):
    """Collocations by plain counting."""
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(5) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, words[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rnd = random.Random(3)
    vocabulary = ["New", "york", "Été", "the", "of", "x" * 300, "a", "b", " ", "ÀB"]
    texts = ["".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(rnd.randrange(60))) for _ in range(300)]
    rows = [(t, rnd.choice(["en", "de", None, "und"]), 1) for t in texts + texts[:40]] + [(None, "en", 1), ("", None, 1), ("a a a a a a a a a", "aa", 1), ("no pair", "xx", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, count int").repartition(3)
    for least, top in ((3, 20), (12, 2000)):
        got = sorted(map(tuple, collocations.collocations(docs, least=least, top=top).collect()))
        assert got == count_phrases([r[:2] for r in rows], least, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_counted_by_their_words(spark):
    texts = spark.createDataFrame([("one two. two three. four five six",)] * 9 + [("one two three",)], "text string").selectExpr("text", "'en' as group")
    words = collocations._words(pa.RecordBatch.from_pydict({"text": ["one two three four five six"], "group": ["en"]}))
    known_words = collocations._bit_table(spark.createDataFrame([(int(h),) for h in words.hashes.view("int64")], "key long"))
    likely = collocations.likely_phrases(texts, known_words, 9, 3).value
    pairs, triples = (collocations._known(likely, collocations._phrase_keys(words, length)[0]).tolist() for length in (2, 3))
    assert pairs == [True, True, False, True, True]
    assert triples == [False, False, False, True]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, deviation string")


def test_whitening_equals_numpy(spark):
    values = np.random.default_rng(4).normal(size=(300, 12)).astype(np.float32) * np.arange(1, 13, dtype=np.float32)
    rows = values.tolist() + values[:5].tolist() + [None, [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [1.0] * 11]
    docs = vectors(spark, rows).repartition(4)
    fit = whitening.fit_whitening(docs, components=4)
    out = whitening.whitened(docs, fit)
    got = {r.vec_id: r for r in out.collect()}
    x = np.floor(np.concatenate([values, values[:5]]).astype(float) * 1024).astype(np.int64) + 100_000
    n = len(x)
    assert (fit.n, sorted(got)) == (n, list(range(n)))
    assert [got[i].deviation for i in range(n)] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    spread, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4])
    assert np.allclose(np.abs([got[i].whitened for i in range(n)]), np.abs(want), atol=1e-9)
    assert np.allclose(fit.explained, spread[::-1][:4] / spread.sum())
    assert whitening.identity_error(out, 4) < 1e-9


def test_whitening_of_degenerate_tables(spark):
    assert whitening.fit_whitening(vectors(spark, [None])) is None
    same = vectors(spark, [[1.0, 2.0]] * 3)
    rows = whitening.whitened(same, whitening.fit_whitening(same)).collect()
    assert [(r.whitened, r.deviation) for r in rows] == [([0.0, 0.0], 0)] * 3
    with pytest.raises(ValueError):
        whitening.fit_whitening(vectors(spark, [[1.0], [1.0, 2.0]]))
    # Entries so far apart that products and distances pass 64 bits.
    wide = vectors(spark, [[1e11, 0.0], [-1e11, 1.0], [3.0, 5.0]])
    rows = whitening.whitened(wide, whitening.fit_whitening(wide)).collect()
    assert rows[0].deviation is None and np.isfinite([r.whitened for r in rows]).all()
