"""Duplicate removal against brute force, on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triagekit.llm.line_runs import repeated_runs, without_repeated_lines
from triagekit.llm.near_duplicates import candidate_links, near_duplicate_groups
from triagekit.llm.repeated_bytes import SOME, SPREAD, _cover_rows, _open_pieces, repeated_starts, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(i for i in sets if sets[i])
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates(spark, words, percent):
    rng = random.Random(3)
    base = [[f"{rng.choice('abcdefghij')}{rng.randint(0, 9)}" for _ in range(rng.randint(1, 90))] for _ in range(15)]
    rows = []
    for i in range(250):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice("xyz") * 3
        rows.append((i, " ".join(text)))
    rows += [(900, None), (901, ""), (902, "One"), (903, "one ")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=words, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups(rows, words, percent)


def test_repeated_bytes(spark):
    rng, length = random.Random(4), 60
    base = ["".join(rng.choice("ab é") for _ in range(rng.randint(1, 400))) for _ in range(12)]
    rows = []
    for i in range(80):
        text = rng.choice(base)
        a, b = rng.randrange(len(text)), rng.randrange(len(text))
        rows.append((i, text[:a] + rng.choice(["", "x"]) + text[b:]))
    rows += [(900, None), (901, ""), (902, "a" * length), (903, "ab" * 500)]
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[j : j + length] for b in data.values() for j in range(len(b) - length + 1))
    want = {}
    for i, b in data.items():
        gone = {k for j in range(len(b) - length + 1) if seen[b[j : j + length]] > 1 for k in range(j, j + length)}
        want[i] = bytes(x for k, x in enumerate(b) if k not in gone)
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=length)
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == want


def test_a_passage_with_many_surroundings(spark):
    rng, length = random.Random(8), 60
    passage = "".join(rng.choice("abcdefgh") for _ in range(150))
    texts = ["".join(rng.choice("ab") for _ in range(70)) + passage + "".join(rng.choice("ab") for _ in range(70)) for _ in range(120)]
    texts += [x[20:250] for x in texts[::7]]
    seen = Counter(t[j : j + length] for t in texts for j in range(len(t) - length + 1))
    want = {(i, j) for i, t in enumerate(texts) for j in range(len(t) - length + 1) if seen[t[j : j + length]] > 1}
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    found = repeated_starts(docs, length, many_around=5).collect()
    assert {(r.key, j) for r in found for j in range(r.start, r.start + r["count"])} == want
    # No bucket takes most of the bytes when one cover string has all these surroundings.
    units = docs.selectExpr("key", "0 as start", "60 as count", "7L as cover", f"{SOME | SPREAD} as state")
    sizes = [r.n for r in _open_pieces(docs, units, length, 8).groupBy("bucket").agg(F.sum(F.length("bytes")).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 0.3 * sum(sizes)


def test_repeated_lines(spark):
    rng = random.Random(5)
    lines = ["a b c", "d", "", "e f", "g h i j k l", " ", "x y"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9)))) for i in range(60)] + [(100, None), (101, "")]
    seen, want = set(), {100: None, 101: ""}
    for i, text in rows[:60]:
        parts, gone = text.split("\n"), set()
        size = [len(x.split()) for x in parts]
        for a in range(len(parts)):
            for b in range(a, len(parts)):
                if size[a] and size[b] and sum(size[a : b + 1]) >= 5:
                    run = tuple(parts[a : b + 1])
                    gone |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
        want[i] = "\n".join(x for k, x in enumerate(parts) if k not in gone)
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=5)
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_repeats_of_a_large_group_are_dealt_to_all_tasks(spark):
    text = "\n".join(f"line {i} of a text that many rows hold" for i in range(20))
    rows = spark.range(0, 400, 1, 2).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("key"), F.col("id").alias("order"), F.lit(text).alias("text"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for k, v in zip(before, ("8", "false")):
        spark.conf.set(k, v)
    try:
        found = [repeated_runs(rows, 10), candidate_links(rows, "doc_id", "text", 4, 85)]
        sizes = [[r["count"] for r in x.groupBy(F.spark_partition_id().alias("task")).count().collect()] for x in found]
        buckets = _cover_rows(rows.select("key", "text"), 60, 8).select(F.size("done_key").alias("n")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for n in [*sizes, [r.n for r in buckets]]:
        assert max(n) < 0.5 * sum(n)


def test_odd_rows_and_empty_tables(spark, odd_docs):
    twice = odd_docs.union(odd_docs.limit(3)).union(odd_docs.selectExpr("cast(null as long)", "text", "lang", "source", "key", "cluster").limit(2))
    for operator in (near_duplicate_groups, without_repeats, without_repeated_lines):
        assert operator(twice).count() == 14
        assert operator(odd_docs.limit(0)).count() == 0
