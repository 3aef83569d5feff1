"""Removal of runs of lines that occur earlier in the corpus.

Every minimal run of lines with ``min_words`` words is a window, and all windows are
compared by their hash.  The smallest line hash in a window chooses the shuffle bucket,
so equal windows meet.  Repeated windows that overlap add up to the full length of a
repeated run.  The first occurrence, by document id and then by line, stays; later
ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.hashing import ByteHash, column_bytes, dealt, filled, mix, slices, word_bounds

_FIELDS = {"window": "long", "order": "long", "key": "long", "start": "int", "end": "int"}


def line_windows(data: np.ndarray, offsets: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """The smallest runs of whole lines with ``min_words`` words, from each first and to each last line.

    For each: ``text`` number, ``start`` and ``end`` line (exclusive), the hash of its
    ``window`` and of its ``fingerprint`` line.
    """
    breaks = np.flatnonzero(data == 10)
    # The empty line after a break at the end of a text holds no words and is left out.
    begins = np.union1d(offsets[:-1], breaks + 1)
    begins = begins[begins < len(data)]
    text = np.searchsorted(offsets, begins, side="right") - 1
    if not len(begins):
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "end", "window", "fingerprint")}
    stops = np.minimum(np.append(begins[1:], offsets[-1]), offsets[text + 1])
    stops = stops - (data[stops - 1] == 10)
    words = np.searchsorted(word_bounds(data, offsets)[0], np.append(begins, offsets[-1]))
    first_line = np.searchsorted(text, np.arange(len(offsets)))
    n = np.arange(len(begins))
    until = np.searchsorted(words, words[:-1] + min_words)
    since = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    worded = words[1:] > words[:-1]
    fits, reaches = worded & (until <= first_line[text + 1]), worded & (since >= first_line[text])
    spans = np.unique(np.concatenate([np.stack([n, until], 1)[fits], np.stack([since, n + 1], 1)[reaches]]), axis=0)
    start, end = spans[:, 0], spans[:, 1]
    hashed = ByteHash(data)
    lines = np.append(hashed.of(begins, stops), np.uint64(0))
    least = np.minimum.reduceat(lines, spans.ravel())[::2] if len(spans) else np.zeros(0, np.uint64)
    base = first_line[text[start]]
    return {"text": text[start], "start": start - base, "end": end - base, "window": hashed.of(begins[start], stops[end - 1]), "fingerprint": mix(least)}


def _later(col: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by window and place, and which of the sorted windows have an earlier equal."""
    order = np.lexsort((col["start"], col["key"], col["order"], col["window"]))
    window, key, start = (col[c][order] for c in ("window", "key", "start"))
    new = np.ones(len(order), bool)
    new[1:] = window[1:] != window[:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    return order, (key != key[head]) | (start != start[head])


def repeated_runs(rows: DataFrame, min_words: int) -> DataFrame:
    """``(key, start, end)``: runs of lines that an earlier place of the corpus holds too.

    ``rows``: key, order, text.  Each task settles repeats among its own documents
    first and passes on one place for each window, so frequent lines stay few.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = line_windows(*column_bytes(part.column("text")), min_words)
            text = found.pop("text")
            found |= {c: part.column(c).to_numpy()[text] for c in ("key", "order")}
            order, later = _later(found)
            found = {k: v[order] for k, v in found.items()}
            head = ~later
            bucket = ((found["fingerprint"] >> np.uint64(33)).astype(np.int64) * buckets) >> 31
            place = np.flatnonzero(head)[np.argsort(bucket[head], kind="stable")]
            cuts = pa.array(np.searchsorted(bucket[place], np.arange(buckets + 1)), pa.int32())
            # Settled repeats need not meet: all buckets take some.
            done, rest = dealt(found["key"][later], buckets)
            columns = [pa.array(np.arange(buckets), pa.int64())]
            for prefix, take, at in (("", place, cuts), ("done_", np.flatnonzero(later)[done], pa.array(rest, pa.int32()))):
                for name, kind in _FIELDS.items():
                    values = found[name][take].astype(np.int32 if kind == "int" else np.int64)
                    columns.append(pa.ListArray.from_arrays(at, pa.array(values)))
            packed = pa.RecordBatch.from_arrays(columns, names=["bucket", *_FIELDS, *(f"done_{c}" for c in _FIELDS)])
            yield filled(packed, "key", "done_key")

    def settle(table: pa.Table) -> pa.Table:
        col = {c: pc.list_flatten(table.column(c)).to_numpy() for c in table.column_names if c != "bucket"}
        order, later = _later(col)
        return pa.table({c: np.concatenate([col[c][order][later], col[f"done_{c}"]]) for c in ("key", "start", "end")})

    schema = ", ".join(f"{p}{k} array<{v}>" for p in ("", "done_") for k, v in _FIELDS.items())
    return rows.mapInArrow(emit, "bucket long, " + schema).groupBy("bucket").applyInArrow(settle, "key long, start int, end int")


def _cut_lines(rows: pa.RecordBatch) -> pa.Array:
    """Each text without its repeated runs, and how many lines went."""
    out, removed = [], []
    for text, start, end in zip(*(rows.column(c).to_pylist() for c in ("text", "starts", "ends"))):
        if text is None or start is None:
            out.append(text)
            removed.append(0)
            continue
        lines = text.split("\n")
        edge = np.zeros(len(lines) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, end, -1)
        gone = np.cumsum(edge[:-1]) > 0
        out.append("\n".join(x for x, drop in zip(lines, gone) if not drop))
        removed.append(int(gone.sum()))
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])


def _without_lines(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for columns in batches:
        rows = pa.RecordBatch.from_arrays(list(columns), ["text", "starts", "ends"])
        yield pa.concat_arrays([_cut_lines(rows.slice(0, 0)), *map(_cut_lines, slices([rows], "text"))])


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without runs of lines that occur earlier, and ``removed_lines``, their number.

    A run is repeated if it holds ``min_words`` words or more and the same lines
    stand in a row earlier: in a document with a smaller id, or further up in the
    same one.  Blank lines at either end of a run stay.  Null ids come last; rows with equal id and text are treated alike.
    Null and empty texts stay as they are.  An existing column ``removed_lines`` is replaced.
    """
    keyed = docs.withColumn("__key", F.xxhash64(F.col(doc_id), F.col(text)))
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    runs = repeated_runs(keyed.select(F.col("__key").alias("key"), order.alias("order"), F.col(text).alias("text")), min_words)
    runs = runs.groupBy(F.col("key").alias("__key")).agg(F.collect_list("start").alias("__starts"), F.collect_list("end").alias("__ends"))
    cut = F.arrow_udf(_without_lines, "text string, removed int")
    joined = keyed.join(runs, "__key", "left").withColumn("__new", cut(F.col(text), "__starts", "__ends"))
    kept = [F.col("__new.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*kept, F.col("__new.removed").alias("removed_lines"))
