"""Groups of near-duplicate documents, by an exact Jaccard join on word shingles.

A document that is similar to another lacks only a small share of its shingles there.  So if
its shingles are put in order, rarest first, the two must meet within the first few.  Rare
shingles are those that few documents have: a document with many that stand nowhere else has
no similar one, and a passage that many unrelated documents quote brings none of them together.
Documents that meet form candidate clusters.  Whole sketches then split these clusters, and
inside what is left, pairs are verified on the full sets.
No pair is missed and no unverified pair counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.llm.components import connected_components, stored
from triagekit.llm.hashing import dealt, filled, mix, shingle_sets, slices

UNLIMITED = 1 << 40
UNIT_SHINGLES = 1_000_000
UNIT_SKETCHES = 4_000
FILTER_BITS = 1 << 25


def _allowed_difference(total: np.ndarray, percent: int) -> np.ndarray:
    """The largest symmetric difference of two similar sets whose sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


def _lists(groups: np.ndarray, n: int, values: np.ndarray) -> pa.Array:
    """One list of values for each group number below ``n``; rows must be sorted by group."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(groups, np.arange(n + 1)), pa.int32()), pa.array(values))


def shared_shingles(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """``(doc_id, room, key, n)``: shingles that ``n`` documents have, more than one, out of a fixed part of all shingles.

    Similar documents lack at most ``100 - percent`` percent of each other's shingles, so twice
    that part of all hashes is enough for them to meet.  A document that happens to have too few
    there takes part with all its shingles.  ``room`` stands in one row of each document, without
    a key: how many of its rarest shingles must be looked at, less those that were counted.
    Shingles travel as arrays, one row for each slice of documents and bucket of keys.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_of_all = np.uint64(min(1 << 16, (2 * (100 - percent) << 16) // 100))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            hashes, first = shingle_sets(part.column("text"), words)
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(ids)), sizes)
            taken = (hashes & np.uint64(0xFFFF)) < part_of_all
            counted, lacking = np.bincount(owner[taken], minlength=len(ids)), sizes * (100 - percent) // 100
            few = counted <= lacking
            taken |= few[owner]
            keys, owner = hashes[taken], owner[taken]
            bucket = (keys >> np.uint64(33)).astype(np.int64) * buckets >> 31
            # With the keys of a document side by side, its id compresses well.
            order = np.argsort(bucket, kind="stable")
            bucket, keys, owner = bucket[order], keys[order], owner[order]
            room = np.where(few, UNLIMITED, lacking + 1 - counted)
            dealt_docs, cuts = dealt(ids, buckets)
            cuts = pa.array(cuts, pa.int32())
            packed = pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets), pa.int64()), _lists(bucket, buckets, keys.view(np.int64)), _lists(bucket, buckets, ids[owner]),
                 pa.ListArray.from_arrays(cuts, pa.array(ids[dealt_docs])), pa.ListArray.from_arrays(cuts, pa.array(room[dealt_docs]))],
                names=["bucket", "keys", "ids", "docs", "room"],
            )
            yield filled(packed, "keys", "docs")

    def count(table: pa.Table) -> pa.Table:
        keys, ids, whole, room = (pc.list_flatten(table.column(c)).to_numpy() for c in ("keys", "ids", "docs", "room"))
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        n = np.diff(starts, append=len(keys))
        n = np.repeat(n, n)
        keys, ids, n = keys[n > 1], ids[n > 1], n[n > 1]
        pad = len(whole)
        return pa.table({
            "doc_id": np.concatenate([whole, ids]),
            "room": pa.concat_arrays([pa.array(room, pa.int64()), pa.nulls(len(ids), pa.int64())]),
            "key": pa.concat_arrays([pa.nulls(pad, pa.int64()), pa.array(keys, pa.int64())]),
            "n": pa.concat_arrays([pa.nulls(pad, pa.int64()), pa.array(n, pa.int64())]),
        })

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    packed = rows.mapInArrow(emit, "bucket long, keys array<long>, ids array<long>, docs array<long>, room array<long>")
    return packed.groupBy("bucket").applyInArrow(count, "doc_id long, room long, key long, n long")


def candidate_links(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that put every pair of similar documents into one cluster."""
    shared = shared_shingles(docs, doc_id, text, words, percent)
    found = F.collect_list(F.when(F.col("key").isNotNull(), F.struct("n", "key")))
    # An id with several texts looks at all its shared shingles.
    room = F.when(F.count("room") > 1, F.lit(UNLIMITED)).otherwise(F.max("room"))
    each = shared.groupBy("doc_id").agg(found.alias("found"), room.alias("room"))
    first = F.least(F.size("found"), F.col("room") + F.size("found")).cast("int")
    rarest = each.where(first > 0).select("doc_id", F.explode(F.slice(F.array_sort("found"), F.lit(1), first)).alias("shingle"))
    met, _ = stored(rarest.select("doc_id", "shingle.key"))
    leaders = met.groupBy("key").agg(F.min("doc_id").alias("b"))
    return met.join(leaders, "key").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()


def set_digests(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """``(doc_id, n_shingles, high, low)``: each set's size and a 128-bit digest of the set."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, first = shingle_sets(part.column("text"), words)
            sums = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
                sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(sums[0]), pa.array(sums[1])], names=["doc_id", "n_shingles", "high", "low"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(digest, "doc_id long, n_shingles long, high long, low long")


def _bit_sketches(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Parity sketches of ``64 * width`` bits, one row for each set."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    code = mix(hashes + np.uint64(99))
    sketch = np.zeros((len(first) - 1, width), np.uint64)
    word = ((code >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
    np.bitwise_xor.at(sketch, (owner, word), np.uint64(1) << (code & np.uint64(63)))
    return sketch


def _connect(ids: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, percent: int, similar: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Enough links to connect all sets whose sketches allow it and that are ``similar``; rows are sorted by size.

    Each set is held against all later ones of a possible size that it isn't connected
    with yet.
    """
    group, links = np.arange(len(ids)), []
    for x in range(len(ids) - 1):
        stop = np.searchsorted(sizes, sizes[x] * 100 // percent, side="right")
        near = np.arange(x + 1, stop)[group[x + 1 : stop] != group[x]]
        if not len(near):
            continue
        apart = np.bitwise_count(sketch[near] ^ sketch[x]).sum(axis=1, dtype=np.int64)
        for y in near[apart <= _allowed_difference(sizes[near] + sizes[x], percent)]:
            if group[y] != group[x] and (similar is None or similar(x, y)):
                links.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return links


def similar_links(ids: np.ndarray, hashes: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough links between similar sets to connect all that similarity connects, verified on the full sets."""
    order = np.argsort(np.diff(first), kind="stable")
    sizes, sets = np.diff(first)[order], [hashes[first[i] : first[i + 1]] for i in order]
    width = min(256, int(sizes[-1]) // 16 + 1)
    sketch = _bit_sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]), width)

    def similar(x: int, y: int) -> bool:
        shared = int(np.isin(sets[x], sets[y], assume_unique=True).sum())
        return 100 * shared >= percent * (sizes[x] + sizes[y] - shared)

    return _connect(ids[order], sizes, sketch, percent, similar)


def likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` isn't among the members, before a join decides.

    The members' ids set bits in a bitmap of fixed size, which every task gets.  The more
    members there are, the more other documents pass.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    marks = members.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, found in marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).collect():
        bits[(part - 1) * len(found) : part * len(found)] = np.frombuffer(bytes(found), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def passes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slots in batches:
            at = slots.to_numpy() - 1
            yield pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.where(F.arrow_udf(passes, "boolean")(slot))


def _units(members: DataFrame, volume: Column, limit: int) -> DataFrame:
    """Where each member of a cluster is compared: ``doc_id``, ``cluster``, ``large`` and ``pairs`` of blocks.

    Small clusters share a unit of work.  A cluster above the limit is cut into blocks,
    and each pair of blocks becomes a unit, so memory stays bounded and all pairs are seen.
    """
    units = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    total = members.groupBy("cluster").agg(F.sum(volume).alias("volume"), F.count("*").alias("docs")).where("docs > 1")
    blocks = F.when(F.col("volume") > limit, F.ceil(F.col("volume") * 2 / F.lit(limit))).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    )
    small = F.array(F.struct(F.lit(-1).alias("i"), F.pmod(F.xxhash64("cluster"), F.lit(units)).cast("int").alias("j")))
    placed = members.join(total.select("cluster", blocks.alias("blocks")), "cluster")
    several = F.col("blocks") > 1
    return stored(placed.select("doc_id", "cluster", F.when(several, F.col("cluster")).otherwise(-1).alias("large"), F.when(several, pairs).otherwise(small).alias("pairs")))[0]


def _by_cluster(table: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    """The rows of a unit sorted by cluster, and the range of each cluster."""
    table = table.combine_chunks().sort_by("cluster")
    cuts = (np.flatnonzero(np.diff(table.column("cluster").to_numpy())) + 1).tolist()
    return table, list(zip([0, *cuts], [*cuts, table.num_rows]))


def _link_table(links: list[tuple[int, int]]) -> pa.Table:
    left, right = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def sketched_links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect documents of a cluster wherever their whole sketches allow similarity.

    A sketch has about one bit for each shingle, a small part of the text's size, and a
    power of two in width, so a wider one folds onto a narrower.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, first = shingle_sets(part.column("text"), words)
            code = mix(hashes + np.uint64(99))
            bits = []
            for a, b in zip(first[:-1], first[1:]):
                width = 1 << max(6, int(b - a - 1).bit_length())
                bits.append(np.packbits(np.bincount((code[a:b] & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), pa.array(bits, pa.binary())], names=["doc_id", "size", "bits"])

    def compare(table: pa.Table) -> pa.Table:
        table, ranges = _by_cluster(table)
        ids, sizes, bits = table.column("doc_id").to_numpy(), table.column("size").to_numpy(), table.column("bits").to_pylist()
        links = []
        for lo, hi in ranges:
            rows = lo + np.argsort(sizes[lo:hi], kind="stable")
            widths = np.array([len(bits[i]) for i in rows])
            for width in np.unique(widths):
                level = rows[(widths == width) | (widths == 2 * width)]
                whole = [np.frombuffer(bits[i], np.uint64) for i in level]
                folded = np.stack([w if len(w) * 8 == width else w[: len(w) // 2] ^ w[len(w) // 2 :] for w in whole])
                links += _connect(ids[level], sizes[level], folded, percent)
        return _link_table(links)

    placed = _units(members, F.lit(1), UNIT_SKETCHES)
    sketches = likely_members(texts, placed).mapInArrow(sketch, "doc_id long, size long, bits binary")
    rows = sketches.join(placed, "doc_id").withColumn("pair", F.explode("pairs")).select("doc_id", "size", "bits", "cluster", "large", "pair.i", "pair.j")
    return rows.groupBy("large", "i", "j").applyInArrow(compare, "a long, b long")


def verified_links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar documents of one cluster, verified on the full sets.

    ``texts``: doc_id, text.  ``members``: doc_id, cluster, n_shingles.
    """
    units = _units(members, F.col("n_shingles"), UNIT_SHINGLES)
    placed = likely_members(texts, units).join(units, "doc_id").withColumn("pair", F.explode("pairs"))
    placed = placed.select("doc_id", "text", "cluster", "large", "pair.i", "pair.j")

    def verify(table: pa.Table) -> pa.Table:
        table, ranges = _by_cluster(table)
        ids = table.column("doc_id").to_numpy()
        hashes, first = shingle_sets(table.column("text"), words)
        links = []
        for lo, hi in ranges:
            if hi - lo > 1:
                links += similar_links(ids[lo:hi], hashes[first[lo] : first[hi]], first[lo : hi + 1] - first[lo], percent)
        return _link_table(links)

    return placed.groupBy("large", "i", "j").applyInArrow(verify, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest id that
    links reach.  Ids must be integers; a repeated id counts as one document with
    several texts.  Null and blank texts have no shingles and link with nothing, and
    rows without an id have no component.  Other columns are ignored.
    """
    digests, _ = stored(set_digests(docs, doc_id, text, words))
    docs = docs.where(F.col(doc_id).isNotNull())
    full = digests.where("n_shingles > 0 and doc_id is not null")
    same = full.groupBy("n_shingles", "high", "low").agg(F.min("doc_id").alias("b"), F.count("*").alias("copies")).where("copies > 1")
    copies, _ = stored(full.join(same, ["n_shingles", "high", "low"]).select(F.col("doc_id").alias("a"), "b").where("a != b").distinct())
    links = candidate_links(docs, doc_id, text, words, percent)
    # One document stands for all with an equal set.
    stand_in = copies.withColumnRenamed("b", "rep")
    links = links.join(stand_in, "a", "left").select(F.coalesce("rep", "a").alias("a"), "b")
    links = links.join(stand_in.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("rep", "b").alias("b"))
    sizes = digests.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    for compare in (sketched_links, verified_links):
        clusters = connected_components(links, "a", "b").withColumnsRenamed({"node": "doc_id", "component": "cluster"})
        links = compare(texts, clusters.join(sizes, "doc_id"), words, percent)
    groups = connected_components(links.union(copies.select("a", "b")), "a", "b")
    return digests.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
