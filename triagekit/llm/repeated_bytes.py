"""Removal of long byte strings that occur more than once in the corpus.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else.  A full suffix array would have to sort every position of the
corpus.  Instead a cover sample is ranked first: a position belongs to the cover
if its short string has the smallest hash in some window of ``length`` bytes, so
two equal long strings always hold a cover position at the same offset.  Every
position is owned by one cover position.  Suffix buckets of the cover are sorted
one at a time:

* a cover string that occurs once settles all positions it owns: none repeats;
* equal surroundings settle them as well: all repeat;
* only the rest, near the edges of copies, is compared position by position,
  bucket by bucket, with one example of each different surrounding.  Where a cover
  string has very many surroundings, the hashes of their long strings are dealt to
  all buckets instead of the bytes to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.hashing import ByteHash, column_bytes, dealt, filled, mix, slices
from triagekit.session import cut_lineage

COVER_BYTES = 48
ALL, SOME, SPREAD = 1, 2, 4
MANY_AROUND = 1_000
# What a packet of hashes holds, and one of runs that a task has settled itself; ``start`` tells them from bytes.
_HASHES, _HASH = -1, np.dtype([("hash", "<u8"), ("key", "<i8"), ("start", "<i4"), ("many", "?")])
_SETTLED, _RUN = -2, np.dtype([("key", "<i8"), ("start", "<i4"), ("count", "<i4")])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    n = len(values)
    rows = -(-n // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    table = padded.reshape(rows, width)
    upto = np.minimum.accumulate(table, axis=1).ravel()
    since = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[: n - width + 1], upto[width - 1 : n])


def cover_units(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of string starts that one cover position owns.

    For each: ``text`` number, ``start`` in the text, ``count`` of positions, the
    ``cover`` string's hash, and the hash of the ``around``ing bytes that the owned
    strings span.  Equal strings are owned at equal offsets.
    """
    gram = min(COVER_BYTES, length)
    starts = np.diff(offsets) - length + 1
    if starts.max(initial=0) <= 0:
        return {k: np.zeros(0, np.uint64 if k in ("cover", "around") else np.int64) for k in ("text", "start", "count", "cover", "around")}
    hashed = ByteHash(data)
    grams = hashed.windows(gram)
    bits = np.uint64(len(data).bit_length())
    # The hash decides; where it ties, the leftmost position.
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    owner = (sliding_least(ranked, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int8)
    live = starts > 0
    change[offsets[:-1][live]] += 1
    change[(offsets[:-1] + starts)[live]] -= 1
    valid = np.cumsum(change[:-1], dtype=np.int8)[: len(owner)].astype(bool)
    new = valid.copy()
    new[1:] &= (owner[1:] != owner[:-1]) | ~valid[:-1]
    new[offsets[:-1][live]] = True
    first = np.flatnonzero(new)
    ends = valid.copy()
    ends[:-1] &= new[1:] | ~valid[1:]
    last = np.flatnonzero(ends)
    text = np.searchsorted(offsets, first, side="right") - 1
    around = mix(hashed.of(first, last + length) + (owner[first] - first).astype(np.uint64))
    return {"text": text, "start": first - offsets[text], "count": last - first + 1, "cover": mix(grams[owner[first]]), "around": around}


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted columns: the run number of each row, and each run's length."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    number = np.cumsum(new) - 1
    return number, np.bincount(number)


def _cover_rows(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Cover units as arrays, one row for each slice of documents and suffix bucket.

    Units that already repeat inside a slice travel once, marked as repeated; the
    others of them come as ``done``, dealt to all buckets by document, so a hot passage
    stays small in every bucket.
    """
    fields = {"cover": "long", "around": "long", "key": "long", "start": "int", "count": "int", "many": "boolean", "done_key": "long", "done_start": "int", "done_count": "int"}

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            unit = cover_units(*column_bytes(part.column("text")), length)
            unit["key"] = part.column("key").to_numpy()[unit.pop("text")]
            order = np.lexsort((unit["around"], unit["cover"]))
            unit = {k: v[order] for k, v in unit.items()}
            run, size = _runs(unit["cover"], unit["around"])
            head = np.ones(len(run), bool)
            head[1:] = run[1:] != run[:-1]
            unit["many"] = size[run] > 1 if len(run) else np.zeros(0, bool)
            bucket = ((unit["cover"][head] >> np.uint64(33)).astype(np.int64) * buckets) >> 31
            cuts = pa.array(np.searchsorted(bucket, np.arange(buckets + 1)), pa.int32())
            done, done_cuts = dealt(unit["key"][~head], buckets)
            done, done_cuts = np.flatnonzero(~head)[done], pa.array(done_cuts, pa.int32())
            columns = [pa.array(np.arange(buckets), pa.int64())]
            for name, kind in fields.items():
                values = unit[name.removeprefix("done_")][done if name.startswith("done_") else head]
                values = values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int32) if kind == "int" else values
                columns.append(pa.ListArray.from_arrays(done_cuts if name.startswith("done_") else cuts, pa.array(values)))
            packed = pa.RecordBatch.from_arrays(columns, names=["bucket", *fields])
            yield filled(packed, "key", "done_key")

    return docs.mapInArrow(emit, "bucket long, " + ", ".join(f"{k} array<{v}>" for k, v in fields.items()))


def _settle(table: pa.Table, many_around: int) -> pa.Table:
    """Sort one suffix bucket and say which cover units repeat in full, and which may in part."""
    col = {c: pc.list_flatten(table.column(c)).to_numpy(zero_copy_only=False) for c in table.column_names if c != "bucket"}
    order = np.lexsort((col["around"], col["cover"]))
    cover, around, key, start, count, many = (col[c][order] for c in ("cover", "around", "key", "start", "count", "many"))
    run, size = _runs(cover, around)
    family, _ = _runs(cover)
    n_runs = np.bincount(family[np.flatnonzero(np.diff(run, prepend=-1))]) if len(run) else np.zeros(0, int)
    whole = (size[run] > 1) | (np.bincount(run, many) > 0)[run] if len(run) else np.zeros(0, bool)
    mixed = (n_runs > 1)[family] if len(run) else np.zeros(0, bool)
    # A family with open units compares them with one example of each surrounding.
    unsettled = (np.bincount(family, mixed & ~whole) > 0)[family] if len(run) else np.zeros(0, bool)
    example = np.diff(run, prepend=-1) > 0
    spread = (n_runs > many_around)[family] if len(run) else np.zeros(0, bool)
    state = np.where(whole, ALL, 0) | np.where(unsettled & example, np.where(spread, SOME | SPREAD, SOME), 0)
    keep = state > 0
    done = len(col["done_key"])
    return pa.table(
        {
            "key": np.concatenate([key[keep], col["done_key"]]),
            "start": np.concatenate([start[keep], col["done_start"]]).astype(np.int32),
            "count": np.concatenate([count[keep], col["done_count"]]).astype(np.int32),
            "cover": np.concatenate([cover[keep], np.zeros(done, np.int64)]),
            "state": np.concatenate([state[keep], np.full(done, ALL)]).astype(np.int32),
        }
    )


def _hashed(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all strings of ``length`` bytes in the pieces; the piece and place of each; the count by piece."""
    sizes = np.array([len(x) for x in pieces], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    hashes = ByteHash(np.frombuffer(b"".join(pieces), np.uint8)).windows(length)
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return hashes[offsets[owner] + place], owner, place, count


def _repeated_runs(twice: np.ndarray, owner: np.ndarray, place: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, first place and length of each run of places that are marked."""
    first = np.flatnonzero(twice & ((place == 0) | ~np.concatenate([[False], twice[:-1]])))
    final = np.flatnonzero(twice & ((place == count[owner] - 1) | ~np.concatenate([twice[1:], [False]])))
    return owner[first], place[first], final - first + 1


def _packets(pieces: list[bytes], key: np.ndarray, start: np.ndarray, length: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """``(start, bucket, bytes)`` of packets with each distinct string of the pieces once, and the repeats among them."""
    hashes, owner, place, count = _hashed(pieces, length)
    order = np.argsort(hashes, kind="stable")
    run, size = _runs(hashes[order])
    twice = np.zeros(len(hashes), bool)
    twice[order] = size[run] > 1
    unit, at, n = _repeated_runs(twice, owner, place, count)
    settled = np.zeros(len(unit), _RUN)
    settled["key"], settled["start"], settled["count"] = key[unit], start[unit] + at, n
    head = order[np.diff(run, prepend=-1) > 0]
    rows = np.zeros(len(head), _HASH)
    rows["hash"], rows["key"], rows["start"], rows["many"] = hashes[head], key[owner[head]], start[owner[head]] + place[head], twice[head]
    for name, packed, by in ((_SETTLED, settled, settled["key"]), (_HASHES, rows, rows["hash"])):
        order, cuts = dealt(np.ascontiguousarray(by), buckets)
        packed = packed[order]
        for bucket in np.flatnonzero(np.diff(cuts)).tolist():
            yield name, bucket, packed[cuts[bucket] : cuts[bucket + 1]].tobytes()


def _compare(length: int):
    """Find the repeated starts among the units of some buckets, position by position."""

    def compare(table: pa.Table) -> pa.Table:
        key, start = table.column("key").to_numpy(), table.column("start").to_numpy()
        content = table.column("bytes")
        hashed, settled = (np.frombuffer(b"".join(content.filter(pa.array(start == k)).to_pylist()), kind) for k, kind in ((_HASHES, _HASH), (_SETTLED, _RUN)))
        run, size = _runs(np.sort(hashed["hash"]))
        order = np.argsort(hashed["hash"], kind="stable")
        # Strings that repeat within one task are settled there; they only tell the others.
        found = hashed[order][(size[run] > 1) & ~hashed["many"][order]]
        whole = start >= 0
        key, start = key[whole], start[whole]
        hashes, owner, place, count = _hashed(content.filter(pa.array(whole)).to_pylist(), length)
        order = np.argsort(hashes, kind="stable")
        run, size = _runs(hashes[order])
        twice = np.zeros(len(hashes), bool)
        twice[order] = size[run] > 1
        unit, at, n = _repeated_runs(twice, owner, place, count)
        return pa.table(
            {
                "key": np.concatenate([key[unit], found["key"], settled["key"]]),
                "start": np.concatenate([start[unit] + at, found["start"], settled["start"]]).astype(np.int32),
                "count": np.concatenate([n, np.ones(len(found), np.int64), settled["count"]]).astype(np.int32),
            }
        )

    return compare


def _open_pieces(docs: DataFrame, settled: DataFrame, length: int, buckets: int) -> DataFrame:
    """The bytes of all units that may repeat in part, by bucket of their cover string, or as packets of hashes by bucket of these."""
    open_units = settled.where(F.col("state") >= SOME).groupBy("key").agg(F.collect_list(F.struct("start", "count", "cover", "state")).alias("units"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = column_bytes(part.column("text"))
            whole = data.tobytes()
            units = part.column("units")
            row = pc.list_parent_indices(units).to_numpy()
            start, count, cover, state = (pc.list_flatten(units).field(i).to_numpy() for i in range(4))
            key = part.column("key").to_numpy()[row]
            at = offsets[row] + start
            pieces = [whole[a : a + n + length - 1] for a, n in zip(at.tolist(), count.tolist())]
            spread = state & SPREAD > 0
            here = np.flatnonzero(~spread)
            names = ["key", "start", "bucket", "bytes"]
            columns = [pa.array(key[here]), pa.array(start[here]), pa.array(np.mod(cover[here], buckets)), pa.array([pieces[i] for i in here], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            if spread.any():
                kinds, numbers, packed = zip(*_packets([pieces[i] for i in np.flatnonzero(spread)], key[spread], start[spread], length, buckets))
                columns = [pa.array(np.zeros(len(kinds), np.int64)), pa.array(kinds, pa.int32()), pa.array(numbers, pa.int64()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.join(open_units, "key").select("key", "text", "units").mapInArrow(cut, "key long, start int, bucket long, bytes binary")


def repeated_starts(docs: DataFrame, length: int, many_around: int = MANY_AROUND) -> DataFrame:
    """``(key, start, count)``: runs of positions in each text whose ``length``-byte strings occur elsewhere too.

    Cover strings with more than ``many_around`` different surroundings are compared by all tasks.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def settle(table: pa.Table) -> pa.Table:
        return _settle(table, many_around)

    settled = cut_lineage(_cover_rows(docs, length, buckets).groupBy("bucket").applyInArrow(settle, "key long, start int, count int, cover long, state int"))
    part = _open_pieces(docs, settled, length, buckets * 4).groupBy("bucket").applyInArrow(_compare(length), "key long, start int, count int")
    return settled.where(F.col("state").bitwiseAND(ALL) > 0).select("key", "start", "count").union(part)


def removed_spans(start: np.ndarray, count: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merge runs of repeated starts into the maximal byte spans that their strings cover."""
    spans: list[list[int]] = []
    for i in np.argsort(start, kind="stable").tolist():
        a, b = int(start[i]), int(start[i] + count[i]) + length - 1
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], b)
        else:
            spans.append([a, b])
    return [(a, b) for a, b in spans]


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row for each document: its id, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    Strings are judged on the input, never across documents, and may overlap.
    Null texts count as empty.  Repeated rows are copies of each other; ids may be
    null or repeat, since rows are told apart by id and text together.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    runs = repeated_starts(rows.select("key", "text"), length).groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            spans, kept, sizes = [], [], []
            for value, found in zip(part.column("text"), part.column("runs")):
                whole = value.as_buffer().to_pybytes() if len(value.as_py()) else b""
                sizes.append(len(whole))
                found = found.values
                gone = [] if found is None or not len(found) else removed_spans(found.field(0).to_numpy(), found.field(1).to_numpy(), length)
                edges = [0, *(x for span in gone for x in span), len(whole)]
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in gone])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    joined = rows.join(runs, "key", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(strip, f"doc_id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
